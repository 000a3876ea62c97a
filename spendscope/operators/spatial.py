"""Point-in-polygon join, fully relational.

Spark has no spatial index, and a bare containment predicate would plan as a
nested loop over every point and polygon. This join uses two levels of
equi-join keys instead:

1. **Grid cells.** Polygons of similar size share a grid whose cells are about as
   large as they are. Each polygon gets the few cells its bounding box touches, and
   each point the one cell it falls in on every grid in use; joining on the cell and
   testing the box gives candidate (point, polygon) pairs. Only ids and boxes travel
   to the cells, never vertex arrays.
2. **Edge strips.** Every polygon edge is a row, tagged with each horizontal
   strip its y-range touches. A candidate joins just the edges of its polygon in
   its own strip, which are the only edges a horizontal ray from the point can
   cross or the point can lie on. The crossing and on-edge tests are plain
   column arithmetic inside generated code, and two aggregations turn them into
   ring parities and then containment.

Strictly inside means inside some part's shell, outside that part's holes, and
on no edge or vertex. With ``d = (x2-x1)(y-y1) - (x-x1)(y2-y1)`` an edge is
crossed by the ray towards +x when ``(y1 > y) != (y2 > y)`` and
``(d > 0) == (y2 > y1)``; the point is on it when ``d = 0`` inside its box.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_size() -> Column:
    """A polygon's own grid cell size: the power of two at or above its box's longer side.

    Any polygon then touches at most two cells along an axis, however large others are.
    """
    side = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"), F.lit(1e-9))
    return F.pow(F.lit(2.0), F.ceil(F.log2(side)).cast("double"))


def polygon_edges(polygons: DataFrame, polygon_id="area_id", geometry_col: str = "geometry",
                  carry=()) -> DataFrame:
    """One row per polygon edge: id column(s), part, ring (0 = shell) and the two end points.

    ``polygon_id`` is a column name or a list of them; ``carry`` lists further
    columns copied to every edge.
    """
    ids = [polygon_id] if isinstance(polygon_id, str) else list(polygon_id)
    keep = ids + list(carry)
    parts = polygons.select(*keep, F.posexplode(geometry_col).alias("_part", "_p"))
    rings = parts.select(*keep, "_part", F.posexplode("_p").alias("_ring", "_r"))
    n = F.size("_r")
    segs = F.zip_with(F.slice("_r", 1, n - 1), F.slice("_r", 2, n - 1),
                      lambda p, q: F.struct(p[0].alias("x1"), p[1].alias("y1"), q[0].alias("x2"), q[1].alias("y2")))
    edges = rings.select(*keep, "_part", "_ring", F.explode(segs).alias("_e"))
    return edges.select(*keep, "_part", "_ring", "_e.x1", "_e.y1", "_e.x2", "_e.y2")


def polygon_centroids(df: DataFrame, key, geometry_col: str = "geometry", out: str = "centroid") -> DataFrame:
    """Planar area-weighted centroid per row of ``df`` (unique on ``key``), as ``struct<x, y>``.

    Shoelace terms are computed per edge as plain columns, relative to the
    geometry's first vertex to keep precision on large coordinates, then summed
    per ring and per geometry. Each shell counts with its absolute area and each
    hole with minus its absolute area, so ring direction does not matter. Zero
    total area gives null. Every input row is kept.
    """
    key = [key] if isinstance(key, str) else list(key)
    g = F.col(geometry_col)
    base = df.select(*key, geometry_col, g[0][0][0][0].alias("_ox"), g[0][0][0][1].alias("_oy"))
    edges = polygon_edges(base.where(g.isNotNull()), key, geometry_col, carry=["_ox", "_oy"])
    ox, oy = F.col("_ox"), F.col("_oy")
    x1, y1, x2, y2 = F.col("x1") - ox, F.col("y1") - oy, F.col("x2") - ox, F.col("y2") - oy
    cross = x1 * y2 - x2 * y1
    rings = (edges.select(*key, "_part", "_ring", "_ox", "_oy", cross.alias("_c"),
                          ((x1 + x2) * cross).alias("_cx"), ((y1 + y2) * cross).alias("_cy"))
             .groupBy(*key, "_part", "_ring")
             .agg(F.sum("_c").alias("_a"), F.sum("_cx").alias("_mx"), F.sum("_cy").alias("_my"),
                  F.first("_ox").alias("_ox"), F.first("_oy").alias("_oy")))
    sign = F.when(F.col("_ring") == 0, F.signum("_a")).otherwise(-F.signum("_a"))
    total = (rings.groupBy(*key)
             .agg(F.sum(sign * F.col("_a")).alias("_A"), F.sum(sign * F.col("_mx")).alias("_MX"),
                  F.sum(sign * F.col("_my")).alias("_MY"), F.first("_ox").alias("_ox"), F.first("_oy").alias("_oy")))
    area3 = F.col("_A") * F.lit(3.0)
    point = F.when(F.col("_A") != 0, F.struct((F.col("_MX") / area3 + F.col("_ox")).alias("x"),
                                               (F.col("_MY") / area3 + F.col("_oy")).alias("y")))
    return df.join(total.select(*key, point.alias(out)), key, "left")


def spatial_join_within(points: DataFrame, polygons: DataFrame, point_col: str = "centroid",
                        polygon_id: str = "area_id", geometry_col: str = "geometry",
                        how: str = "left", cell=None, key=None, strips_per_cell: int = 16) -> DataFrame:
    """Join each point to every polygon that strictly contains it.

    ``points`` needs ``point_col`` (``struct<x, y>``) and a unique ``key`` (default:
    all its other columns); ``polygons`` needs ``polygon_id``, ``geometry_col`` and
    the box columns ``x_min, y_min, x_max, y_max``. Polygon columns other than the
    geometry and box are carried to the result. With ``how='left'`` a point inside
    no polygon keeps one row with null polygon columns; ``how='inner'`` drops it.
    ``cell`` sets one cell size for all polygons; it changes the work, never the result.
    """
    key = list(key) if key else [c for c in points.columns if c != point_col]
    box_cols = ["x_min", "y_min", "x_max", "y_max"]
    size = F.lit(float(cell)) if cell is not None else cell_size()
    boxes = polygons.where(F.col("x_min").isNotNull()).select(polygon_id, *box_cols, size.alias("_cell"))
    # Doubles have about 2,000 powers of two, and shapes use a few of them.
    sizes = boxes.agg(F.sort_array(F.collect_set("_cell"))).first()[0]
    c = F.col("_cell")
    h = c / F.lit(float(strips_per_cell))

    poly_cells = (boxes.withColumn("_gx", F.explode(F.sequence(F.floor(F.col("x_min") / c),
                                                                F.floor(F.col("x_max") / c))))
                  .withColumn("_gy", F.explode(F.sequence(F.floor(F.col("y_min") / c),
                                                          F.floor(F.col("y_max") / c)))))
    pts = (points.where(F.col(point_col).isNotNull())
           .select(*key, F.col(point_col)["x"].alias("_px"), F.col(point_col)["y"].alias("_py"),
                   F.explode(F.lit(sizes).cast("array<double>")).alias("_cell")))
    point_cells = pts.select("*", F.floor(F.col("_px") / c).alias("_gx"), F.floor(F.col("_py") / c).alias("_gy"),
                             F.floor(F.col("_py") / h).alias("_strip"))
    candidates = (point_cells.join(poly_cells, ["_cell", "_gx", "_gy"])
                  .where((F.col("_px") >= F.col("x_min")) & (F.col("_px") <= F.col("x_max"))
                         & (F.col("_py") >= F.col("y_min")) & (F.col("_py") <= F.col("y_max")))
                  .select(*key, polygon_id, "_px", "_py", "_strip"))

    shapes = polygons.where(F.col("x_min").isNotNull()).select(polygon_id, geometry_col, size.alias("_cell"))
    edges = polygon_edges(shapes, polygon_id, geometry_col, carry=["_cell"])
    lo_y, hi_y = F.least("y1", "y2"), F.greatest("y1", "y2")
    strips = edges.withColumn("_strip", F.explode(F.sequence(F.floor(lo_y / h), F.floor(hi_y / h))))

    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    px, py = F.col("_px"), F.col("_py")
    d = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    crosses = ((y1 > py) != (y2 > py)) & ((d > 0) == (y2 > y1))
    on = ((d == 0) & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
          & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))
    tested = candidates.join(strips, [polygon_id, "_strip"]).select(
        *key, polygon_id, "_part", "_ring", crosses.cast("int").alias("_x"), on.alias("_on"))
    rings = (tested.groupBy(*key, polygon_id, "_part", "_ring")
             .agg((F.sum("_x") % 2 == 1).alias("_odd"), F.max("_on").alias("_on")))
    verdict = (rings.groupBy(*key, polygon_id)
               .agg(F.collect_set(F.when((F.col("_ring") == 0) & F.col("_odd"), F.col("_part"))).alias("_shells"),
                    F.collect_set(F.when((F.col("_ring") > 0) & F.col("_odd"), F.col("_part"))).alias("_holes"),
                    F.max("_on").alias("_on")))
    inside = (F.size(F.array_except("_shells", "_holes")) > 0) & ~F.col("_on")
    hits = verdict.where(inside).select(*key, polygon_id)

    extra = [col for col in polygons.columns if col not in (polygon_id, geometry_col, *box_cols)]
    if extra:
        hits = hits.join(polygons.select(polygon_id, *extra), polygon_id)
    how_back = "inner" if how == "inner" else "left"
    return points.join(hits, key, how_back)
