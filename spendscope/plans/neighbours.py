"""What lies near what: the nearest income for districts in no area, and whether neighbouring areas resemble each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.nearest import nearest_shapes
from spendscope.operators.spatial import polygon_centroids, polygon_edges
from spendscope.plans.areas import AREA_INCOME_ROWS_SQL
from spendscope.plans.boundaries import CENTROIDS_SQL
from spendscope.plans.findings import UNMATCHED_DISTRICTS_SQL

MEASURES = ("income", "spending")


def nearest_income(unmatched: DataFrame, centroid_areas: DataFrame, area_inc: DataFrame) -> DataFrame:
    """The income of the area whose border is nearest, for every district whose centroid lies in no area."""
    lost = unmatched.where("reason = 'no area'").join(centroid_areas.select("district_id", "centroid"), "district_id")
    points = lost.select(F.col("district_id").alias("key"), F.col("centroid.x").alias("px"), F.col("centroid.y").alias("py"))
    areas = area_inc.where(F.col("is_valid") & F.col("income").isNotNull())
    borders = polygon_edges(areas, "area_id").select(F.col("area_id").alias("id"), "x1", "y1", "x2", "y2")
    near = nearest_shapes(points, borders).select(F.col("key").alias("district_id"), F.col("id").alias("area_id"), "distance")
    return (near.join(areas.select("area_id", "area_name", "income"), "area_id")
            .join(lost.select("district_id", "cumulative_expenditure"), "district_id")
            .select("district_id", "area_id", "area_name", "income", "distance", "cumulative_expenditure"))


def area_resemblance(areas: DataFrame, profile: DataFrame, k: int = 5) -> DataFrame:
    """Every area's income and spending beside the mean of its ``k`` nearest areas, and Moran's I over all of them.

    ``areas`` has area_id, is_valid and geometry, ``profile`` income and spending by area_id. An index above 0 means that
    neighbours are alike. Only areas with a centroid and a value take part in a measure.
    """
    centres = polygon_centroids(areas.where("is_valid").select("area_id", "geometry"), "area_id").where("centroid is not null")
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])
    cells = (centres.select("area_id", "centroid").join(profile.select("area_id", *MEASURES), "area_id")
             .select("area_id", "centroid", F.inline(values)).where("value is not null"))
    found = None
    for measure in MEASURES:
        own = cells.where(F.col("measure") == measure)
        x, y = F.col("centroid.x"), F.col("centroid.y")
        near = nearest_shapes(own.select(F.col("area_id").alias("key"), x.alias("px"), y.alias("py")),
                              own.select(F.col("area_id").alias("id"), x.alias("x1"), y.alias("y1"), x.alias("x2"), y.alias("y2")),
                              k, others_only=True).withColumn("measure", F.lit(measure))
        found = near if found is None else found.unionByName(near)
    others = cells.select("measure", F.col("area_id").alias("id"), F.col("value").alias("other"))
    means = (found.join(others, ["measure", "id"]).groupBy("measure", F.col("key").alias("area_id"))
             .agg(F.avg("other").alias("neighbour_mean")))
    rows = cells.drop("centroid").join(means, ["measure", "area_id"], "left")
    totals = rows.groupBy("measure").agg(F.avg("value").alias("m"), (F.min("value") < F.max("value")).alias("varies"))
    rows = rows.join(totals, "measure").withColumn("m", F.when(F.col("varies"), F.col("m")))
    index = rows.groupBy("measure").agg(F.try_divide(
        F.sum((F.col("value") - F.col("m")) * (F.col("neighbour_mean") - F.col("m"))),
        F.sum((F.col("value") - F.col("m")) ** 2)).alias("moran_i"))
    side = lambda c: F.when(F.col(c) > F.col("m"), "high").otherwise("low")
    pattern = F.when(F.col("m").isNotNull(), F.concat(side("value"), F.lit("-"), side("neighbour_mean")))
    return rows.join(index, "measure").select("measure", "area_id", "value", "neighbour_mean", pattern.alias("pattern"), "moran_i")


# Reference statement over the raw tables, used by the tests.

NEAREST_AREA_INCOME_SQL = f"""WITH lost AS ({UNMATCHED_DISTRICTS_SQL}), {CENTROIDS_SQL}, {AREA_INCOME_ROWS_SQL},
rings AS (SELECT area_id, unnest(flatten(geometry)) AS r FROM area_income WHERE is_valid AND income IS NOT NULL),
ends AS (SELECT area_id, unnest(list_transform(range(1, len(r)), lambda i: [r[i][1], r[i][2], r[i + 1][1], r[i + 1][2]])) AS e FROM rings),
offsets AS (
  SELECT l.district_id, l.cumulative_expenditure, area_id, e[3] - e[1] AS dx, e[4] - e[2] AS dy,
         c.centroid.x - e[1] AS px, c.centroid.y - e[2] AS py
  FROM lost l JOIN centroids c ON c.district_id = l.district_id, ends WHERE l.reason = 'no area'),
along AS (SELECT *, greatest(0, least(1, coalesce((px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS t FROM offsets),
distances AS (
  SELECT district_id, cumulative_expenditure, area_id, min(sqrt((px - t * dx) ** 2 + (py - t * dy) ** 2)) AS distance
  FROM along GROUP BY ALL)
SELECT d.district_id, d.area_id, a.area_name, a.income, d.distance, d.cumulative_expenditure
FROM distances d JOIN area_income a ON a.area_id = d.area_id
QUALIFY row_number() OVER (PARTITION BY d.district_id ORDER BY d.distance, d.area_id) = 1"""
