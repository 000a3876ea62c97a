"""Area income jobs: parse the survey's bracket counts, take each area's latest
values, estimate mean household income, and attach it to the area boundaries.

Survey names only match boundary names after upper-casing and trimming, so both
sides are normalised before the join. The latest value of each bracket column is
taken independently with ``max_by`` over (null year last, year), so one area's
columns may come from different survey years, and raw text is chosen before it
is parsed, so junk in the latest year gives null rather than an older value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import bracket_mean, count_missing, row_total
from spendscope.functions.text import normalize_name, parse_count, parse_year
from spendscope.operators.aggregates import latest_snapshot
from spendscope.operators.quantiles import cut_by_edges, exact_quantiles
from spendscope.operators.scaling import minmax_scale
from spendscope.operators.similar_names import similar_pairs
from spendscope.plans import sqlparts as q
from spendscope.plans.boundaries import area_geometry
from spendscope.sources.tables import BRACKET_COUNT_COLUMNS

COUNTS = ("c1", "c2", "c3", "c4", "c5")


def bracket_counts(brackets: DataFrame) -> DataFrame:
    """Every survey row with its year, normalised area name and five parsed counts."""
    return brackets.select("record_id", parse_year("acs_year").alias("year"),
                           normalize_name("community_area").alias("area_name"),
                           *[parse_count(c).alias(n) for c, n in zip(BRACKET_COUNT_COLUMNS, COUNTS)])


def survey_rows(brackets: DataFrame) -> DataFrame:
    """Every survey row as in :func:`bracket_counts`, with its total population."""
    names = dict(zip(COUNTS, BRACKET_COUNT_COLUMNS)) | {"population": "total_population"}
    return brackets.select("record_id", parse_year("acs_year").alias("year"), normalize_name("community_area").alias("area_name"),
                           *[parse_count(raw).alias(name) for name, raw in names.items()])


def household_totals(counts: DataFrame) -> DataFrame:
    """Household total over the five brackets (nulls skipped) and the number of missing counts."""
    return counts.select("record_id", row_total(COUNTS).cast("bigint").alias("households"),
                         count_missing(COUNTS).cast("int").alias("n_missing"))


def mean_income(counts: DataFrame) -> DataFrame:
    """Mean household income per survey row from bracket counts and fixed midpoints."""
    return counts.select("record_id", "year", "area_name", bracket_mean(COUNTS).alias("income"))


def latest_brackets(brackets: DataFrame) -> DataFrame:
    """Per normalised area name, each bracket's latest non-null raw text, then parsed."""
    rows = brackets.select(normalize_name("community_area").alias("area_name"),
                           parse_year("acs_year").alias("year"),
                           *[F.col(c).alias(n) for c, n in zip(BRACKET_COUNT_COLUMNS, COUNTS)])
    snap = latest_snapshot(rows.where(F.col("area_name").isNotNull()), ["area_name"], ["year"], COUNTS)
    return snap.select("area_name", F.col("latest_year"), *[parse_count(n).alias(n) for n in COUNTS])


def survey_estimates(brackets: DataFrame) -> DataFrame:
    """Per normalised area name: household total and estimated mean income."""
    snap = latest_brackets(brackets)
    return snap.select("area_name", row_total(COUNTS).cast("bigint").alias("households"),
                       bracket_mean(COUNTS).alias("income"))


def area_income(areas: DataFrame, brackets: DataFrame) -> DataFrame:
    """Every area boundary with its parsed geometry, latest household count and income."""
    named = areas.select("area_id", normalize_name("community").alias("area_name"), "the_geom")
    shapes = area_geometry(named, carry=("area_name",))
    est = survey_estimates(brackets)
    return (shapes.join(est, "area_name", "left")
            .select("area_id", "area_name", "geometry", "is_valid", "income", "households",
                    "x_min", "y_min", "x_max", "y_max"))


def area_income_join(areas: DataFrame, brackets: DataFrame) -> DataFrame:
    """Area ids and names left-joined to the latest survey estimate by normalised name."""
    names = areas.select("area_id", normalize_name("community").alias("area_name"))
    return names.join(survey_estimates(brackets), "area_name", "left").select(
        "area_id", "area_name", "income", "households")


def name_keys(areas: DataFrame, brackets: DataFrame) -> DataFrame:
    """Each distinct join key, which sources it occurs in, and its number of raw spellings."""
    a = areas.select(F.col("community").alias("raw"), F.lit(1).alias("src"))
    b = brackets.select(F.col("community_area").alias("raw"), F.lit(2).alias("src"))
    raw = a.unionByName(b).where(F.col("raw").isNotNull()).distinct()
    return (raw.withColumn("area_name", normalize_name("raw"))
            .groupBy("area_name")
            .agg(F.max(F.col("src") == 1).alias("in_bounds"), F.max(F.col("src") == 2).alias("in_survey"),
                 F.countDistinct("raw").alias("n_spellings")))


def name_proposals(areas: DataFrame, brackets: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Boundary areas whose names resemble a survey name that matches none; ``best`` marks a single nearest one."""
    keys = name_keys(areas, brackets)
    lost = keys.where(F.coalesce("in_survey", F.lit(False)) & ~F.coalesce("in_bounds", F.lit(False)))
    pairs = similar_pairs(lost.select(F.col("area_name").alias("name")),
                          keys.where("in_bounds").select(F.col("area_name").alias("name")), min_similarity)
    own = Window.partitionBy("left_name")
    top = F.max("similarity").over(own)
    ranked = pairs.withColumn("top", F.col("similarity") == top)
    best = F.col("top") & (F.sum(F.col("top").cast("int")).over(own) == 1)
    return ranked.select(F.col("left_name").alias("survey_name"), F.col("right_name").alias("area_name"), "similarity", best.alias("best"))


def income_edge_cut(area_inc: DataFrame, edges=(0.0, 40000.0, 60000.0, 80000.0, 1e9)) -> DataFrame:
    """Each area's income placed in right-closed bins from fixed ascending edges."""
    return area_inc.select("area_id", "income", cut_by_edges(F.col("income"), edges).alias("bin"))


def income_minmax(area_inc: DataFrame) -> DataFrame:
    """Each area's income on 0-1 between the lowest and highest area income."""
    bounds = area_inc.agg(F.min("income").alias("lo"), F.max("income").alias("hi"))
    bound = area_inc.withColumn("_lo", bounds.select("lo").scalar()).withColumn("_hi", bounds.select("hi").scalar())
    scaled, no_data = minmax_scale(F.col("income"), F.col("_lo"), F.col("_hi"))
    return bound.select("area_id", "income", scaled.alias("scaled"), no_data.alias("no_data"))


def income_ranges(area_inc: DataFrame, q: int = 5) -> DataFrame:
    """Quantile bins of income over all areas with an income: bounds, midpoint and label."""
    probs = [i / q for i in range(q + 1)]
    edges = exact_quantiles(area_inc.where(F.col("income").isNotNull()), "income", probs)
    rows = edges.select(F.posexplode(F.arrays_zip(F.slice("q", 1, q).alias("lo"),
                                                   F.slice("q", 2, q).alias("hi"))).alias("i", "e"))
    lo, hi = F.col("e.lo"), F.col("e.hi")

    def k(v):
        return F.format_number(F.rint(v / 1000.0), 0)

    label = F.concat(F.lit("$"), F.regexp_replace(k(lo), ",", ""), F.lit("k - $"),
                     F.regexp_replace(k(hi), ",", ""), F.lit("k"))
    return rows.select((F.col("i") + 1).cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
                       ((lo + hi) / 2).alias("mid"), label.alias("label"))


# Reference statements over the raw tables, used by the tests.

COUNTS_SQL = f"""counts AS (
  SELECT record_id, {q.integral('acs_year')} AS year, {q.norm_name('community_area')} AS area_name,
         {q.count('under_25000')} AS c1, {q.count('from_25000_to_49999')} AS c2,
         {q.count('from_50000_to_74999')} AS c3, {q.count('from_75000_to_125000')} AS c4,
         {q.count('from_125000_up')} AS c5
  FROM income_brackets)"""

_TOTAL = "(coalesce(c1, 0) + coalesce(c2, 0) + coalesce(c3, 0) + coalesce(c4, 0) + coalesce(c5, 0))"
_WEIGHTED = "(12500.0 * c1 + 37500.0 * c2 + 62500.0 * c3 + 100000.0 * c4 + 175000.0 * c5)"
_INCOME = f"CAST({_WEIGHTED} AS DOUBLE) / nullif(CAST({_TOTAL} AS DOUBLE), 0)"

BRACKET_COUNT_PARSE_SQL = f"""WITH {COUNTS_SQL}
SELECT record_id, year, area_name, c1, c2, c3, c4, c5 FROM counts"""

BRACKET_HOUSEHOLD_TOTAL_SQL = f"""WITH {COUNTS_SQL}
SELECT record_id, CAST({_TOTAL} AS BIGINT) AS households,
       CAST((c1 IS NULL)::INT + (c2 IS NULL)::INT + (c3 IS NULL)::INT + (c4 IS NULL)::INT + (c5 IS NULL)::INT AS INTEGER) AS n_missing
FROM counts"""

BRACKET_MEAN_INCOME_SQL = f"""WITH {COUNTS_SQL}
SELECT record_id, year, area_name, {_INCOME} AS income FROM counts"""


def _latest(raw_col: str) -> str:
    return (f"arg_max({raw_col}, (year IS NULL, coalesce(year, 0))) FILTER (WHERE {raw_col} IS NOT NULL)")


SNAPSHOT_SQL = f"""snap_rows AS (
  SELECT {q.norm_name('community_area')} AS area_name, {q.integral('acs_year')} AS year, *
  FROM income_brackets),
snap_raw AS (
  SELECT area_name, max(year) AS latest_year,
         {_latest('under_25000')} AS r1, {_latest('from_25000_to_49999')} AS r2,
         {_latest('from_50000_to_74999')} AS r3, {_latest('from_75000_to_125000')} AS r4,
         {_latest('from_125000_up')} AS r5
  FROM snap_rows WHERE area_name IS NOT NULL GROUP BY area_name),
snap AS (
  SELECT area_name, latest_year, {q.count('r1')} AS c1, {q.count('r2')} AS c2, {q.count('r3')} AS c3,
         {q.count('r4')} AS c4, {q.count('r5')} AS c5
  FROM snap_raw),
estimates AS (
  SELECT area_name, CAST({_TOTAL} AS BIGINT) AS households, {_INCOME} AS income FROM snap)"""

LATEST_BRACKET_SNAPSHOT_SQL = f"""WITH {SNAPSHOT_SQL}
SELECT area_name, latest_year, c1, c2, c3, c4, c5 FROM snap"""

AREA_INCOME_JOIN_SQL = f"""WITH {SNAPSHOT_SQL}
SELECT a.area_id, {q.norm_name('a.community')} AS area_name, e.income, e.households
FROM area_bounds a LEFT JOIN estimates e ON {q.norm_name('a.community')} = e.area_name"""

AREA_INCOME_ROWS_SQL = f"""{SNAPSHOT_SQL},
area_parsed AS (SELECT area_id, {q.norm_name('community')} AS area_name, {q.wkt_geometry('the_geom')} AS g FROM area_bounds),
area_income AS (
  SELECT a.area_id, a.area_name, CASE WHEN {q.geometry_ok('a.g')} THEN a.g END AS geometry,
         {q.geometry_ok('a.g')} AS is_valid, e.income, e.households
  FROM area_parsed a LEFT JOIN estimates e ON a.area_name = e.area_name)"""

AREA_INCOME_SQL = f"""WITH {AREA_INCOME_ROWS_SQL}
SELECT area_id, area_name, geometry, is_valid, income, households FROM area_income"""

AREA_NAME_NORMALIZE_SQL = f"""WITH raw AS (
  SELECT DISTINCT raw, src FROM (
    SELECT community AS raw, 1 AS src FROM area_bounds
    UNION ALL SELECT community_area, 2 FROM income_brackets) WHERE raw IS NOT NULL)
SELECT {q.norm_name('raw')} AS area_name, bool_or(src = 1) AS in_bounds, bool_or(src = 2) AS in_survey,
       count(DISTINCT raw) AS n_spellings
FROM raw GROUP BY 1"""

INCOME_EDGE_CUT_SQL = f"""WITH {AREA_INCOME_ROWS_SQL}
SELECT area_id, income,
  CAST(CASE WHEN income IS NULL OR income < 0 OR income > 1e9 THEN NULL
       WHEN income <= 40000 THEN 1 WHEN income <= 60000 THEN 2 WHEN income <= 80000 THEN 3 ELSE 4 END AS INTEGER) AS bin
FROM area_income"""

INCOME_MINMAX_SCALE_SQL = f"""WITH {AREA_INCOME_ROWS_SQL},
b AS (SELECT min(income) AS lo, max(income) AS hi FROM area_income)
SELECT area_id, income,
  CASE WHEN income IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (income - b.lo) / (b.hi - b.lo) END AS scaled,
  income IS NULL AS no_data
FROM area_income, b"""

AREA_INCOME_RANGES_SQL = f"""WITH {AREA_INCOME_ROWS_SQL},
{q.quantiles('aq', 'area_income', 'income', q.QUINTILES)}
SELECT CAST(a.i + 1 AS INTEGER) AS bin, a.value AS lo, b.value AS hi, (a.value + b.value) / 2 AS mid,
       '$' || CAST(CAST(round_even(a.value / 1000, 0) AS BIGINT) AS VARCHAR) || 'k - $'
           || CAST(CAST(round_even(b.value / 1000, 0) AS BIGINT) AS VARCHAR) || 'k' AS label
FROM aq a JOIN aq b ON b.i = a.i + 1"""

_PIECES = "(CASE WHEN len(area_name) > 0 THEN list_distinct(list_transform(range(1, greatest(len(area_name) - 2, 1) + 1), lambda i: substring(area_name, i, 3))) ELSE [] END)"

AREA_NAME_PROPOSALS_SQL = f"""WITH keys AS ({AREA_NAME_NORMALIZE_SQL}),
pieces AS (SELECT *, {_PIECES} AS p FROM keys),
pairs AS (
  SELECT s.area_name AS survey_name, b.area_name, len(list_intersect(s.p, b.p)) / len(list_distinct(s.p || b.p)) AS similarity
  FROM pieces s, pieces b WHERE s.in_survey AND NOT s.in_bounds AND b.in_bounds),
ranked AS (SELECT *, rank() OVER (PARTITION BY survey_name ORDER BY similarity DESC) AS k FROM pairs)
SELECT survey_name, area_name, similarity, k = 1 AND count(*) FILTER (WHERE k = 1) OVER (PARTITION BY survey_name) = 1 AS best
FROM ranked QUALIFY similarity >= 0.5"""
