"""Nearest shapes by planar distance, without comparing every point with every shape.

Borders are cut into short pieces on a grid. A point looks at the nine cells around it, which hold every piece
within one cell's width. If enough shapes lie that near, the point is done; the others look again on a grid of
twice the width. So crowded places are settled on small cells, and far points take a few more rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialize


def segment_distance() -> Column:
    """Distance from (px, py) to the segment (x1, y1)-(x2, y2)."""
    px, py, x1, y1, x2, y2 = (F.col(c) for c in ("px", "py", "x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    along = F.coalesce(F.try_divide((px - x1) * dx + (py - y1) * dy, dx * dx + dy * dy), F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(px - x1 - t * dx, py - y1 - t * dy)


def nearest_shapes(points: DataFrame, segments: DataFrame, k: int = 1, others_only: bool = False) -> DataFrame:
    """(key, id, distance) of the ``k`` shapes nearest to every point; ties go to the smaller id.

    ``points`` has a unique key, px and py; ``segments`` has id, x1, y1, x2 and y2, several rows per shape. With
    ``others_only`` the shape whose id equals the point's key is left out. Where fewer than ``k`` shapes exist, all are returned.
    """
    # Both directions of a shared border give the same distance to the last digit.
    turned = F.struct("x1", "y1") > F.struct("x2", "y2")
    ends = [F.when(turned, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in (("x1", "x2"), ("y1", "y2"), ("x2", "x1"), ("y2", "y1"))]
    segments = segments.select("id", *ends)
    side = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    size = segments.agg(F.count("*").alias("n"), F.countDistinct("id").alias("shapes"), F.avg(side).alias("side"),
                        F.min(F.least("x1", "x2")).alias("x0"), F.max(F.greatest("x1", "x2")).alias("x9"),
                        F.min(F.least("y1", "y2")).alias("y0"), F.max(F.greatest("y1", "y2")).alias("y9")).first()
    reach = points.agg(F.min("px").alias("x0"), F.max("px").alias("x9"), F.min("py").alias("y0"), F.max("py").alias("y9")).first()
    found = points.sparkSession.createDataFrame([], f"key {points.schema['key'].dataType.simpleString()}, "
                                                    f"id {segments.schema['id'].dataType.simpleString()}, distance double")
    if not size.n or reach.x0 is None:
        return found
    extent = max(max(size.x9, reach.x9) - min(size.x0, reach.x0), max(size.y9, reach.y9) - min(size.y0, reach.y0), 1e-9)
    width = max(extent / math.sqrt(size.n), size.side)
    # A piece touches at most two cells along an axis; its distance is that of the whole segment.
    parts = F.greatest(F.ceil(side / F.lit(width)), F.lit(1))
    at = lambda a, b, i: F.col(a) + (F.col(b) - F.col(a)) * (i / F.col("parts"))
    pieces = segments.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pieces = materialize(pieces.select(
        "id", "x1", "y1", "x2", "y2", at("x1", "x2", F.col("part")).alias("ax"), at("y1", "y2", F.col("part")).alias("ay"),
        at("x1", "x2", F.col("part") + 1).alias("bx"), at("y1", "y2", F.col("part") + 1).alias("by")), "border-pieces")
    left, wanted = materialize(points.select("key", "px", "py"), "points"), min(k, size.shapes)
    order = Window.partitionBy("key").orderBy("distance", "id")
    cells = lambda a, b, w: F.explode(F.sequence(F.floor(F.least(a, b) / w), F.floor(F.greatest(a, b) / w)))
    around = lambda c, w: F.explode(F.sequence(F.floor(F.col(c) / w) - 1, F.floor(F.col(c) / w) + 1))
    while True:
        w, last = F.lit(width), width > 2 * extent
        near = (left.withColumn("gx", around("px", w)).withColumn("gy", around("py", w))
                .join(pieces.withColumn("gx", cells("ax", "bx", w)).withColumn("gy", cells("ay", "by", w)), ["gx", "gy"]))
        if others_only:
            near = near.where("id <> key")
        best = (near.groupBy("key", "id").agg(F.min(segment_distance()).alias("distance"))
                .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))
        best = materialize(best.withColumn("kth", F.max(F.when(F.col("place") == wanted, F.col("distance"))).over(
            Window.partitionBy("key"))), "nearest")
        settled = best if last else best.where(F.col("kth") <= width * (1 - 1e-9))
        found = found.unionByName(settled.select("key", "id", "distance"))
        if last:
            return found
        left = materialize(left.join(settled.select("key").distinct(), "key", "left_anti"), "points")
        if left.isEmpty():
            return found
        width *= 2
