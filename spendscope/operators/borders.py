"""Smaller polygons whose shared borders stay shared.

Borders are cut where more than two lines meet. What lies between two such places is one stretch, which neighbours walk in
opposite directions; it is simplified in one direction only, so both get the same line and still meet without gaps or overlaps.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers may not have this package installed, so the function's code ships with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _offsets(line: np.ndarray) -> np.ndarray:
    """Distance of every point from the segment between the line's ends."""
    start, along = line[0], line[-1] - line[0]
    t = np.clip((line - start) @ along / max(along @ along, 1e-300), 0, 1)
    return np.hypot(*(line - start - t[:, None] * along).T)


def simplify_line(line: np.ndarray, tolerance: float) -> np.ndarray:
    """Leave out points closer than ``tolerance`` to the line that is left; its ends and farthest point always stay.

    The result is the same in both directions.
    """
    turned = line[::-1].tolist() < line.tolist()
    line = line[::-1] if turned else line
    keep = np.zeros(len(line), dtype=bool)
    keep[[0, -1]] = True
    spans = [(0, len(line) - 1, True)]
    while spans:
        a, b, whole = spans.pop()
        if b - a < 2:
            continue
        away = _offsets(line[a:b + 1])
        far = a + int(np.argmax(away))
        if whole or away[far - a] > tolerance:
            keep[far] = True
            # A ring without any meeting place is a line that ends where it starts; its halves need a point each.
            closed = bool((line[a] == line[b]).all())
            spans += [(a, far, closed), (far, b, closed)]
    return line[keep][::-1] if turned else line[keep]


def simplify_ring(points: np.ndarray, meets: np.ndarray, tolerance: float) -> np.ndarray:
    """Simplify a closed ring between the vertices at which lines meet."""
    points, meets = points[:-1], meets[:-1]
    first = int(np.argmax(meets)) if meets.any() else int(np.lexsort(points.T[::-1])[0])
    points, meets = np.roll(points, -first, axis=0), np.roll(meets, -first)
    points = np.append(points, points[:1], axis=0)
    cuts = [0, *(np.flatnonzero(meets[1:]) + 1).tolist(), len(points) - 1]
    parts = [simplify_line(points[a:b + 1], tolerance) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate([part[:-1] for part in parts] + [points[-1:]])


def simplify_shared_borders(polygons: DataFrame, tolerance: float, polygon_id: str = "area_id",
                            geometry_col: str = "geometry") -> DataFrame:
    """``polygon_id``, the simplified geometry, and the number of vertices before and after.

    Borders count as shared where neighbours have the same vertices. Polygons without a geometry are left out. Neighbours that
    only lie near each other may come to touch if their gap is narrower than twice the tolerance.
    """
    rings = polygons.where(F.col(geometry_col).isNotNull()).select(polygon_id, F.posexplode(geometry_col).alias("part", "p"))
    rings = rings.select(polygon_id, "part", F.posexplode("p").alias("ring", "points")).where(F.size("points") > 3)
    n = F.size("points")
    vertices = rings.select(polygon_id, "part", "ring", F.posexplode("points").alias("i", "at"), "points", n.alias("n"))
    # The last vertex repeats the first, so the one before the first is the last but one.
    before = F.get("points", F.when(F.col("i") == 0, F.col("n") - 2).otherwise(F.col("i") - 1))
    after = F.get("points", F.when(F.col("i") == F.col("n") - 1, F.lit(1)).otherwise(F.col("i") + 1))
    vertices = vertices.select(polygon_id, "part", "ring", "i", "at", before.alias("before"), after.alias("after"))
    meets = (vertices.select("at", F.explode(F.array("before", "after")).alias("next")).distinct()
             .groupBy("at").agg((F.count("*") > 2).alias("meets")))
    marked = vertices.select(polygon_id, "part", "ring", "i", "at").join(meets, "at").groupBy(polygon_id, "part", "ring").agg(
        F.array_sort(F.collect_list(F.struct("i", F.col("at")[0].alias("x"), F.col("at")[1].alias("y"), "meets"))).alias("v"))

    @F.pandas_udf("array<array<double>>")
    def simplified(x: pd.Series, y: pd.Series, meets: pd.Series) -> pd.Series:
        return pd.Series([simplify_ring(np.column_stack([a, b]), np.asarray(m, bool), tolerance).tolist()
                          for a, b, m in zip(x, y, meets)])

    done = marked.select(polygon_id, "part", "ring", F.size("v").alias("before"), simplified("v.x", "v.y", "v.meets").alias("points"))
    parts = done.groupBy(polygon_id, "part").agg(
        F.array_sort(F.collect_list(F.struct("ring", "points"))).alias("rings"), F.sum("before").alias("before"),
        F.sum(F.size("points")).alias("after"))
    return parts.groupBy(polygon_id).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("part", F.col("rings.points").alias("rings")))), lambda p: p["rings"]).alias(geometry_col),
        F.sum("before").alias("n_vertices"), F.sum("after").alias("n_left"))
