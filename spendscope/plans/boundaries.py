"""District boundary jobs: stack the current and retired files, keep one shape per
district, parse WKT, attach ledger totals, and export map features.

De-duplication runs before WKT parsing, so only the winning row of each district
is parsed. The catalog is one row per district; its join to the ledger rollup is
an equi-join on the district id, planned by adaptive execution as a broadcast when
the rollup is small and as a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.geometry import (bounding_box, geometry_to_geojson, vertex_count,
                                           with_parsed_geometry)
from spendscope.functions.text import normalize_id
from spendscope.operators.dedup import dedup_keep_first, union_sources
from spendscope.operators.spatial import polygon_centroids
from spendscope.plans import sqlparts as q

SOURCE_NAMES = {1: "current", 2: "retired"}


def boundary_union(current: DataFrame, retired: DataFrame) -> DataFrame:
    """Both boundary files stacked, duplicates kept, with ``source_rank`` 1 (current) or 2 (retired)."""
    stacked = union_sources([current, retired], ["objectid", "ref", "name", "the_geom"])
    return stacked.select("objectid", "source_rank", normalize_id("ref").alias("district_id"),
                          "name", "the_geom")


def boundary_dedup(union: DataFrame) -> DataFrame:
    """One row per district id: current before retired, then the lowest object id."""
    rows = union.where(F.col("district_id").isNotNull())
    return dedup_keep_first(rows, ["district_id"], ["source_rank", "objectid"], count_alias="n_candidates")


def name_pairs(union: DataFrame) -> DataFrame:
    """Distinct (district_id, name) pairs, names compared exactly as stored."""
    return union.where(F.col("district_id").isNotNull()).select("district_id", "name").distinct()


def geometry_parse(union: DataFrame) -> DataFrame:
    """Every boundary row's WKT parsed, with its source file and vertex count."""
    parsed = with_parsed_geometry(union.select("objectid", "source_rank", "the_geom"), "the_geom")
    source = F.when(F.col("source_rank") == 1, "current").otherwise("retired")
    return parsed.select("objectid", source.alias("source"), "geometry", "is_valid",
                         F.when(F.col("is_valid"), vertex_count("geometry")).alias("n_vertices"))


def district_catalog(union: DataFrame, rollup: DataFrame) -> DataFrame:
    """One parsed boundary per district with the district's ledger totals.

    Districts with no ledger rows keep null totals; ledger-only districts are absent.
    """
    kept = boundary_dedup(union)
    named = kept.select("district_id", F.col("name").alias("district_name"), "the_geom")
    shapes = with_parsed_geometry(named, "the_geom").drop("the_geom")
    totals = rollup.select("district_id", "cumulative_expenditure", "cumulative_increment", "ratio")
    return shapes.join(totals, "district_id", "left")


def invalid_geometry_count(catalog: DataFrame) -> int:
    """Number of catalogued districts whose boundary did not parse."""
    return catalog.where(~F.col("is_valid")).count()


def district_centroids(catalog: DataFrame) -> DataFrame:
    """Area-weighted centroid of every valid catalogued boundary (null for zero area)."""
    valid = catalog.where(F.col("is_valid")).select("district_id", "geometry")
    return polygon_centroids(valid, ["district_id"]).select("district_id", "centroid")


def coverage_audit(ledger: DataFrame, union: DataFrame) -> DataFrame:
    """Which districts have ledger rows, a current boundary and a retired one.

    The ledger is first reduced to one count per district, then stacked with the
    boundary ids, so a single aggregation reconciles all three sources.
    """
    led = (ledger.where(F.col("district_id").isNotNull()).groupBy("district_id")
           .agg(F.count("*").alias("n")).select("district_id", F.lit(0).alias("src"), "n"))
    bounds = (union.where(F.col("district_id").isNotNull())
              .select("district_id", F.col("source_rank").alias("src"), F.lit(0).cast("bigint").alias("n")))
    allrows = led.unionByName(bounds)
    agg = allrows.groupBy("district_id").agg(
        F.max(F.col("src") == 0).alias("in_ledger"),
        F.max(F.col("src") == 1).alias("in_current"),
        F.max(F.col("src") == 2).alias("in_retired"),
        F.sum("n").alias("n_ledger_rows"))
    shape = (F.when(F.col("in_current"), "current").when(F.col("in_retired"), "retired"))
    return agg.select("district_id", "in_ledger", "in_current", "in_retired",
                      F.col("n_ledger_rows").cast("bigint").alias("n_ledger_rows"),
                      shape.alias("shape_source"))


def id_spellings(ledger_raw: DataFrame, current: DataFrame, retired: DataFrame) -> DataFrame:
    """Every distinct raw district id text across the three sources with its canonical id.

    Each source is first counted per raw text (partial aggregation), then the three
    small count tables are stacked and summed.
    """
    parts = [src.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("raw_id")).agg(F.count("*").alias("n"))
             for src, c in ((ledger_raw, "tif_number"), (current, "ref"), (retired, "ref"))]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = stacked.groupBy("raw_id").agg(F.sum("n").cast("bigint").alias("n_rows"))
    return counts.select("raw_id", normalize_id("raw_id").alias("district_id"), "n_rows")


def geojson_features(catalog: DataFrame) -> DataFrame:
    """One GeoJSON feature per valid catalogued district; nulls are written as JSON null."""
    props = F.struct("district_id", "district_name", "cumulative_expenditure", "ratio")
    feature = F.struct(F.lit("Feature").alias("type"), geometry_to_geojson("geometry").alias("geometry"),
                       props.alias("properties"))
    return (catalog.where(F.col("is_valid"))
            .select("district_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")))


def read_features(spark, path: str) -> DataFrame:
    """Read exported features back as (district_id, feature)."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.properties.district_id").alias("district_id"),
                       F.col("value").alias("feature"))


def area_geometry(areas: DataFrame, carry=()) -> DataFrame:
    """Area boundaries parsed, with their bounding boxes (null when invalid).

    Columns named in ``carry`` are kept beside the parsed shape.
    """
    parsed = with_parsed_geometry(areas.select("area_id", *carry, "the_geom"), "the_geom")
    return parsed.select("area_id", *carry, "geometry", "is_valid", *bounding_box("geometry"))


# Reference statements over the raw tables, used by the tests.

UNION_SQL = f"""union_rows AS (
  SELECT objectid, 1 AS source_rank, {q.norm_id('ref')} AS district_id, name, the_geom FROM district_bounds
  UNION ALL
  SELECT objectid, 2 AS source_rank, {q.norm_id('ref')} AS district_id, name, the_geom FROM district_bounds_retired)"""

BOUNDARY_UNION_SQL = f"""WITH {UNION_SQL}
SELECT objectid, source_rank, district_id, name, the_geom FROM union_rows"""

DEDUP_SQL = f"""{UNION_SQL},
dedup AS (
  SELECT district_id, arg_min(objectid, (source_rank, objectid)) AS objectid,
         min(source_rank) AS source_rank, arg_min_null(name, (source_rank, objectid)) AS name,
         arg_min_null(the_geom, (source_rank, objectid)) AS the_geom, count(*) AS n_candidates
  FROM union_rows WHERE district_id IS NOT NULL GROUP BY district_id)"""

BOUNDARY_DEDUP_SQL = f"""WITH {DEDUP_SQL}
SELECT district_id, objectid, source_rank, name, n_candidates FROM dedup"""

DISTRICT_NAME_PAIRS_SQL = f"""WITH {UNION_SQL}
SELECT DISTINCT district_id, name FROM union_rows WHERE district_id IS NOT NULL"""

CATALOG_COVERAGE_AUDIT_SQL = f"""WITH {q.PARSED_LEDGER}, {UNION_SQL},
ids AS (
  SELECT district_id, 0 AS src FROM parsed WHERE district_id IS NOT NULL
  UNION ALL SELECT district_id, source_rank FROM union_rows WHERE district_id IS NOT NULL)
SELECT district_id, bool_or(src = 0) AS in_ledger, bool_or(src = 1) AS in_current,
       bool_or(src = 2) AS in_retired, count(*) FILTER (WHERE src = 0) AS n_ledger_rows,
       CASE WHEN bool_or(src = 1) THEN 'current' WHEN bool_or(src = 2) THEN 'retired' END AS shape_source
FROM ids GROUP BY district_id"""

DISTRICT_GEOMETRY_PARSE_SQL = f"""WITH {UNION_SQL},
parsed AS (SELECT objectid, source_rank, {q.wkt_geometry('the_geom')} AS g FROM union_rows),
checked AS (SELECT *, {q.geometry_ok('g')} AS ok FROM parsed)
SELECT objectid, CASE WHEN source_rank = 1 THEN 'current' ELSE 'retired' END AS source,
       CASE WHEN ok THEN g END AS geometry, ok AS is_valid,
       CASE WHEN ok THEN CAST(len(flatten(flatten(g))) AS INTEGER) END AS n_vertices
FROM checked"""

AREA_GEOMETRY_PARSE_SQL = f"""WITH parsed AS (SELECT area_id, {q.wkt_geometry('the_geom')} AS g FROM area_bounds),
checked AS (SELECT area_id, CASE WHEN {q.geometry_ok('g')} THEN g END AS geometry, {q.geometry_ok('g')} AS is_valid FROM parsed)
SELECT area_id, geometry, is_valid,
  list_min(list_transform(flatten(flatten(geometry)), lambda v: v[1])) AS x_min,
  list_min(list_transform(flatten(flatten(geometry)), lambda v: v[2])) AS y_min,
  list_max(list_transform(flatten(flatten(geometry)), lambda v: v[1])) AS x_max,
  list_max(list_transform(flatten(flatten(geometry)), lambda v: v[2])) AS y_max
FROM checked"""

CATALOG_SQL = f"""{DEDUP_SQL}, {q.ROLLUP},
cat_parsed AS (SELECT district_id, name AS district_name, {q.wkt_geometry('the_geom')} AS g FROM dedup),
catalog AS (
  SELECT c.district_id, c.district_name, CASE WHEN {q.geometry_ok('c.g')} THEN c.g END AS geometry,
         {q.geometry_ok('c.g')} AS is_valid, r.cumulative_expenditure, r.cumulative_increment, r.ratio
  FROM cat_parsed c LEFT JOIN rollup_ratio r ON c.district_id = r.district_id)"""

DISTRICT_CATALOG_SQL = f"""WITH {CATALOG_SQL}
SELECT district_id, district_name, geometry, is_valid, cumulative_expenditure, cumulative_increment, ratio
FROM catalog"""

_CX, _CY = q.centroid_xy("geometry")

CENTROIDS_SQL = f"""{CATALOG_SQL},
centroids AS (
  SELECT district_id, CASE WHEN {_CX} IS NOT NULL THEN {{'x': {_CX}, 'y': {_CY}}} END AS centroid
  FROM catalog WHERE is_valid)"""

DISTRICT_CENTROIDS_SQL = f"""WITH {CENTROIDS_SQL}
SELECT district_id, centroid FROM centroids"""

DISTRICT_ID_NORMALIZE_SQL = f"""WITH raw AS (
  SELECT tif_number AS raw_id FROM tif_ledger UNION ALL SELECT ref FROM district_bounds
  UNION ALL SELECT ref FROM district_bounds_retired)
SELECT raw_id, {q.norm_id('raw_id')} AS district_id, count(*) AS n_rows
FROM raw WHERE raw_id IS NOT NULL GROUP BY raw_id"""
