"""Matching districts to areas: centroids, the point-in-polygon join, and the
matched table with income quintiles that every equity analysis starts from.

The matched table has one row per (district, containing area). It is small
next to the ledger (one row per district at most a few times over), and the
analyses read it several times (bin edges, bins, fits), so jobs persist it once
in the shared folder and continue from the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.quantiles import quantile_bins
from spendscope.operators.spatial import polygon_centroids, spatial_join_within
from spendscope.plans import sqlparts as q
from spendscope.plans.areas import AREA_INCOME_ROWS_SQL
from spendscope.plans.boundaries import CENTROIDS_SQL

MATCHED_COLUMNS = ["district_id", "district_name", "cumulative_expenditure", "ratio", "centroid",
                   "area_id", "area_name", "income"]


def area_polygons(area_inc: DataFrame) -> DataFrame:
    """Areas with valid geometry, with their boxes, name and income."""
    return area_inc.where(F.col("is_valid")).select("area_id", "geometry", "x_min", "y_min", "x_max", "y_max",
                                                    "area_name", "income")


def centroid_area_join(catalog: DataFrame, area_inc: DataFrame) -> DataFrame:
    """Each district centroid with every area strictly containing it, or one row with no area."""
    valid = catalog.where(F.col("is_valid")).select("district_id", "geometry")
    points = polygon_centroids(valid, ["district_id"]).drop("geometry")
    polys = area_polygons(area_inc).select("area_id", "geometry", "x_min", "y_min", "x_max", "y_max")
    return spatial_join_within(points, polys, "centroid", "area_id", how="left", key=["district_id"]).select(
        "district_id", "centroid", "area_id")


def matched_districts(catalog: DataFrame, area_inc: DataFrame) -> DataFrame:
    """(district, area) pairs where the area strictly contains the district's centroid,
    keeping pairs with both income and spending."""
    valid = catalog.where(F.col("is_valid")).select("district_id", "district_name", "cumulative_expenditure",
                                                    "ratio", "geometry")
    points = polygon_centroids(valid, ["district_id"]).drop("geometry").where(F.col("centroid").isNotNull())
    pairs = spatial_join_within(points, area_polygons(area_inc), "centroid", "area_id", how="inner",
                                key=["district_id"])
    return (pairs.where(F.col("income").isNotNull() & F.col("cumulative_expenditure").isNotNull())
            .select(*MATCHED_COLUMNS))


def with_quintiles(matched: DataFrame, q: int = 5) -> DataFrame:
    """Label each matched row with its income quintile (edges over these rows; repeats fail)."""
    binned = quantile_bins(matched, "income", q, out="quintile")
    return binned.select(*MATCHED_COLUMNS[:-1], "income", "quintile",
                         F.concat(F.lit("Q"), F.col("quintile").cast("string")).alias("label"),
                         F.col("quintile_low").alias("income_low"), F.col("quintile_high").alias("income_high"))


DISTRICT_INCOME_COLUMNS = ["district_id", "district_name", "cumulative_expenditure", "ratio", "centroid",
                           "area_id", "area_name", "income", "quintile", "label"]


# Reference statements over the raw tables, used by the tests.


INSIDE_SQL = q.contains("a.geometry", "c.centroid.x", "c.centroid.y")

CENTROID_AREA_JOIN_SQL = f"""WITH {CENTROIDS_SQL}, {AREA_INCOME_ROWS_SQL},
hits AS (
  SELECT c.district_id, c.centroid, a.area_id FROM centroids c JOIN area_income a
    ON a.is_valid AND c.centroid IS NOT NULL AND {INSIDE_SQL})
SELECT district_id, centroid, area_id FROM hits
UNION ALL
SELECT district_id, centroid, NULL FROM centroids c
WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.district_id = c.district_id)"""

MATCHED_SQL = f"""{CENTROIDS_SQL}, {AREA_INCOME_ROWS_SQL},
matched AS (
  SELECT c.district_id, cat.district_name, cat.cumulative_expenditure, cat.ratio, c.centroid,
         a.area_id, a.area_name, a.income
  FROM centroids c JOIN catalog cat ON cat.district_id = c.district_id
  JOIN area_income a ON a.is_valid AND c.centroid IS NOT NULL AND {INSIDE_SQL}
  WHERE a.income IS NOT NULL AND cat.cumulative_expenditure IS NOT NULL),
{q.quantiles('iq', 'matched', 'income', q.QUINTILES)}, {q.edges_array('iq')},
district_income AS (
  SELECT m.*, {q.cut('m.income', 'e')} AS quintile, e[{q.cut('m.income', 'e')}] AS income_low,
         e[{q.cut('m.income', 'e')} + 1] AS income_high
  FROM matched m, iq_edges)"""

DISTRICT_INCOME_SQL = f"""WITH {MATCHED_SQL}
SELECT district_id, district_name, cumulative_expenditure, ratio, centroid, area_id, area_name, income,
       quintile, 'Q' || quintile AS label
FROM district_income"""
