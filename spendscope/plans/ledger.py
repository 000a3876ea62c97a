"""Ledger jobs: parse the raw annual report rows and roll them up per district.

The raw ledger holds one text row per district report, with ids typed many ways,
years as text, and money as report text. ``parse_ledger`` turns it into typed
columns with native expressions only; every other ledger job starts from it, so
they all share one set of cleaning rules. Aggregations group by district with
partial (map-side) aggregation, so a district holding a large share of all rows
is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import safe_ratio, scale_units
from spendscope.functions.text import (MONEY_TYPE, format_money, normalize_id, normalize_name,
                                       parse_currency, parse_year, trim_unicode)
from spendscope.operators.aggregates import latest_non_null, recency
from spendscope.plans import sqlparts as q
from spendscope.session import materialize
from spendscope.sources.tables import LEDGER_COLUMNS, require_columns

# Ordering of report rows from earliest to latest: by year, a missing year after
# every year, then by record id.
ROW_ORDER = ("year", "row_id")


def parse_ledger(raw: DataFrame) -> DataFrame:
    """Typed ledger rows, one per raw row, duplicates kept.

    Columns: row_id, district_id, year, expenditure, increment_cum, revenue,
    filed_at, and bad (no usable id or year).
    """
    require_columns(raw, LEDGER_COLUMNS, "tif_ledger")
    district_id = normalize_id("tif_number")
    year = parse_year("report_year")
    return raw.select(
        F.col("record_id").alias("row_id"),
        district_id.alias("district_id"),
        year.alias("year"),
        parse_currency("total_expenditure").alias("expenditure"),
        parse_currency("property_tax_increment_cumulative").alias("increment_cum"),
        parse_currency("property_tax_revenue").alias("revenue"),
        F.col("filed_at"),
        (district_id.isNull() | year.isNull()).alias("bad"),
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows without a usable district id or year, with their original text and a reason.

    ``reason`` names what is missing: ``missing district id``, ``missing report
    year``, or both joined by ``; ``.
    """
    no_id = normalize_id("tif_number").isNull()
    no_year = parse_year("report_year").isNull()
    reason = F.concat_ws("; ", F.when(no_id, F.lit("missing district id")),
                         F.when(no_year, F.lit("missing report year")))
    return raw.where(no_id | no_year).withColumn("reason", reason)


def currency_fields(raw: DataFrame) -> DataFrame:
    """The three money columns of every ledger row parsed to decimals."""
    return raw.select(
        "record_id",
        parse_currency("total_expenditure").alias("expenditure"),
        parse_currency("property_tax_increment_cumulative").alias("increment_cum"),
        parse_currency("property_tax_revenue").alias("revenue"),
    )


def year_counts(raw: DataFrame) -> DataFrame:
    """Rows per parsed report year; unparseable years form one null group."""
    return raw.groupBy(parse_year("report_year").alias("year")).agg(F.count("*").alias("n_rows"))


def report_years(ledger: DataFrame) -> DataFrame:
    """Distinct non-null report years, flagging the latest as the default selection."""
    years = ledger.where(F.col("year").isNotNull()).select("year").distinct()
    latest = ledger.agg(F.max("year")).scalar()
    return years.select("year", (F.col("year") == latest).alias("is_latest")).orderBy("year")


def latest_year(ledger: DataFrame):
    """The latest parsed report year, as a scalar column for use in filters."""
    return ledger.agg(F.max("year")).scalar()


def _year_value(ledger: DataFrame, year):
    return latest_year(ledger) if year is None else F.lit(int(year))


def money_sum(c) -> F.Column:
    """Sum of non-null amounts, 0 when there are none, as ``DECIMAL(18,2)``."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TYPE)


def district_total_spend(ledger: DataFrame) -> DataFrame:
    """Total expenditure and row count per non-null district id."""
    return (ledger.where(F.col("district_id").isNotNull())
            .groupBy("district_id")
            .agg(money_sum("expenditure").alias("total"), F.count("*").alias("n_rows")))


def district_year_spend(ledger: DataFrame) -> DataFrame:
    """Total expenditure per district and report year that occur together."""
    return (ledger.where(F.col("district_id").isNotNull() & F.col("year").isNotNull())
            .groupBy("district_id", "year")
            .agg(money_sum("expenditure").alias("total")))


def period_spend(ledger: DataFrame, year=None) -> DataFrame:
    """Spend per district in one year (default: the latest year); 0 when all are null."""
    y = _year_value(ledger, year)
    return (ledger.where(F.col("district_id").isNotNull() & (F.col("year") == y))
            .groupBy("district_id")
            .agg(money_sum("expenditure").alias("spend")))


def latest_increment(ledger: DataFrame) -> DataFrame:
    """Last reported cumulative increment per district, skipping rows without one."""
    return latest_non_null(ledger.where(F.col("district_id").isNotNull()),
                           ["district_id"], "increment_cum", ROW_ORDER,
                           value_alias="increment", order_alias="latest_year")


def district_rollup(ledger: DataFrame) -> DataFrame:
    """Per district: total spending, last reported increment, and spending per dollar of it.

    One aggregation computes both the total and the latest increment, so the
    ledger is scanned and shuffled once.
    """
    inc = F.col("increment_cum")
    order = recency(*ROW_ORDER)
    rolled = (ledger.where(F.col("district_id").isNotNull())
              .groupBy("district_id")
              .agg(money_sum("expenditure").alias("cumulative_expenditure"),
                   F.max_by(F.when(inc.isNotNull(), inc), F.when(inc.isNotNull(), order))
                   .alias("cumulative_increment")))
    return rolled.withColumn("ratio", safe_ratio("cumulative_expenditure", "cumulative_increment"))


def rollup_as_filed(ledger: DataFrame) -> DataFrame:
    """The rollup of every district as it was known at the end of each year, from its first filing to the latest of all.

    Reports are first summed per district and filing year; running totals over these few rows then give every year's state.
    """
    inc, order = F.col("increment_cum"), recency(*ROW_ORDER)
    filed = (ledger.where(F.col("district_id").isNotNull() & F.col("filed_at").isNotNull())
             .groupBy("district_id", F.year("filed_at").alias("filed_by"))
             .agg(F.sum("expenditure").alias("spent"), F.max(F.when(inc.isNotNull(), order)).alias("order"),
                  F.max_by(F.when(inc.isNotNull(), inc), F.when(inc.isNotNull(), order)).alias("increment")))
    filed = materialize(filed, "filed-by-year")
    years = filed.groupBy("district_id").agg(F.min("filed_by").alias("first")).select(
        "district_id", F.explode(F.sequence("first", filed.agg(F.max("filed_by")).scalar())).alias("filed_by"))
    so_far = Window.partitionBy("district_id").orderBy("filed_by").rowsBetween(Window.unboundedPreceding, 0)
    state = years.join(filed, ["district_id", "filed_by"], "left").select(
        "district_id", "filed_by", F.coalesce(F.sum("spent").over(so_far), F.lit(0)).cast(MONEY_TYPE).alias("cumulative_expenditure"),
        F.max_by("increment", "order").over(so_far).alias("cumulative_increment"))
    return state.withColumn("ratio", safe_ratio("cumulative_expenditure", "cumulative_increment"))


def complete_rows(ledger: DataFrame) -> DataFrame:
    """Parsed rows that have a district id, a year and an expenditure."""
    return (ledger.where(F.col("district_id").isNotNull() & F.col("year").isNotNull()
                         & F.col("expenditure").isNotNull())
            .select(F.col("row_id").alias("record_id"), "district_id", "year", "expenditure"))


def year_slice(ledger: DataFrame, year=None) -> DataFrame:
    """Parsed rows of one report year (default: the latest)."""
    y = _year_value(ledger, year)
    return (ledger.where(F.col("year") == y)
            .select(F.col("row_id").alias("record_id"), "district_id", "expenditure", "increment_cum"))


def ratio_below(rollup: DataFrame, limit: float = 10.0) -> DataFrame:
    """Districts whose ratio is present and strictly below ``limit``; negatives stay."""
    return rollup.where(F.col("ratio") < F.lit(float(limit))).select("district_id", "ratio")


def spending_in_units(rollup: DataFrame) -> DataFrame:
    """Cumulative spending in thousands and millions, and millions to one decimal."""
    c = F.col("cumulative_expenditure")
    return rollup.select("district_id",
                         scale_units(c, 1e3).alias("spend_k"),
                         scale_units(c, 1e6).alias("spend_m"),
                         scale_units(c, 1e6, 1).alias("spend_m_1"))


def money_labels(rollup: DataFrame) -> DataFrame:
    """Report text for cumulative spending in dollars, millions and thousands."""
    c = F.col("cumulative_expenditure").cast("double")
    return rollup.select("district_id",
                         format_money(c, "", 0).alias("dollars"),
                         format_money(c / 1e6, "M", 1, separator=False).alias("millions"),
                         format_money(c / 1e3, "k", 0, separator=False).alias("thousands"))


def late_filings(ledger: DataFrame, lag_days: int = 365) -> DataFrame:
    """Reports filed later than ``lag_days`` after the last instant of their report year.

    The limit is December 31, 23:59:59.999999 of the year plus the lag;
    ``days_late`` counts whole days past it, rounded down. A year beyond the calendar's
    range, as a typing error can make, has no limit to be late for.
    """
    next_year = F.make_timestamp_ntz(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    year_end = F.when(F.col("year").between(1, 9998), next_year) - F.expr("INTERVAL 1 MICROSECOND")
    limit = year_end + F.make_dt_interval(F.lit(int(lag_days)))
    late_us = F.timestamp_diff("MICROSECOND", limit, F.col("filed_at").cast("timestamp_ntz"))
    return (ledger.where(F.col("year").isNotNull() & F.col("filed_at").isNotNull() & (late_us > 0))
            .select(F.col("row_id").alias("record_id"), "district_id", "year", "filed_at",
                    F.floor(late_us / F.lit(86_400_000_000)).cast("int").alias("days_late")))


def report_digest(raw: DataFrame) -> F.Column:
    """SHA-256 over every column but record_id as stored; null and empty text differ.

    Copies are grouped by it, so long texts never enter a shuffle.
    """
    stored = F.struct(*[F.col(c).cast("string").alias(c) for c in raw.columns if c != "record_id"])
    return F.unhex(F.sha2(F.to_json(stored), 256))


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Groups of two or more raw rows equal in every column but record_id.

    Counting distinct record ids is planned as a two-level aggregation, so a group of
    copies holding a large share of rows is still combined map-side.
    """
    return (raw.select("record_id", report_digest(raw).alias("digest")).groupBy("digest")
            .agg(F.min("record_id").alias("first_record_id"),
                 F.count("*").alias("n_rows"),
                 F.countDistinct("record_id").alias("n_record_ids"))
            .where(F.col("n_rows") >= 2)
            .select("first_record_id", "n_rows", "n_record_ids"))


def repeat_impact(raw: DataFrame) -> DataFrame:
    """Per district: spending over all rows, spending with each report counted once, and the extra rows."""
    reports = (raw.select(normalize_id("tif_number").alias("district_id"),
                          parse_currency("total_expenditure").alias("expenditure"), report_digest(raw).alias("digest"))
               .where(F.col("district_id").isNotNull())
               .groupBy("district_id", "digest", "expenditure")
               .agg(F.sum("expenditure").alias("all_copies"), F.count("*").alias("copies")))
    return reports.groupBy("district_id").agg(
        money_sum("all_copies").alias("total"), money_sum("expenditure").alias("total_once"),
        F.sum(F.col("copies") - 1).alias("n_extra"))


def repair_ids(raw: DataFrame, union: DataFrame) -> DataFrame:
    """The raw ledger with missing or unknown district ids filled in where the name tells them.

    A row whose id is missing or in no boundary file (``needs_id``) takes the id of the boundaries
    with the same name, if they agree on one; an ambiguous name proposes nothing. Adds district_id,
    needs_id, n_candidates and proposed_id; rows with a usable id have no candidates looked up (null).

    Names are looked up once for every different id and name that lacks a usable id, so the ledger's rows
    meet one short table.
    """
    def name_key(c):
        key = trim_unicode(F.regexp_replace(normalize_name(c), " TIF$", ""))
        return F.when(key != "", key)

    bounds = union.where(F.col("district_id").isNotNull()).select("district_id", name_key("name").alias("name_key")).distinct()
    known = bounds.select("district_id").distinct()
    named = bounds.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(
        F.count("*").alias("n"), F.min("district_id").alias("only_id"))
    rows = raw.withColumn("district_id", normalize_id("tif_number")).withColumn("name_key", name_key("tif_name"))
    lost = (rows.select("district_id", "name_key").distinct().join(known, "district_id", "left_anti").join(named, "name_key", "left")
            .select(F.col("district_id").alias("lost_id"), F.col("name_key").alias("lost_name"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_candidates"),
                    F.when(F.col("n") == 1, F.col("only_id")).alias("proposed_id")))
    same = F.col("district_id").eqNullSafe(F.col("lost_id")) & F.col("name_key").eqNullSafe(F.col("lost_name"))
    rows = rows.join(materialize(lost, "lost-ids"), same, "left").withColumn("needs_id", F.col("n_candidates").isNotNull())
    return rows.select(*[F.coalesce("proposed_id", c).alias(c) if c == "tif_number" else c for c in raw.columns],
                       "district_id", "needs_id", "n_candidates", "proposed_id")


# Reference statements over the raw tables, used by the tests.

LEDGER_CLEAN_SQL = f"""WITH {q.PARSED_LEDGER}
SELECT row_id, district_id, year, expenditure, increment_cum, revenue, filed_at,
       (district_id IS NULL OR year IS NULL) AS bad
FROM parsed"""

QUARANTINE_ROWS_SQL = f"""SELECT record_id, tif_number, report_year,
  concat_ws('; ', CASE WHEN {q.norm_id('tif_number')} IS NULL THEN 'missing district id' END,
                  CASE WHEN {q.integral('report_year')} IS NULL THEN 'missing report year' END) AS reason
FROM tif_ledger
WHERE {q.norm_id('tif_number')} IS NULL OR {q.integral('report_year')} IS NULL"""

CURRENCY_PARSE_SQL = f"""SELECT record_id,
  {q.money('total_expenditure')} AS expenditure,
  {q.money('property_tax_increment_cumulative')} AS increment_cum,
  {q.money('property_tax_revenue')} AS revenue
FROM tif_ledger"""

REPORT_YEAR_COUNTS_SQL = f"""SELECT {q.integral('report_year')} AS year, count(*) AS n_rows
FROM tif_ledger GROUP BY 1"""

REPORT_YEARS_SQL = f"""WITH {q.PARSED_LEDGER}
SELECT DISTINCT year, year = (SELECT max(year) FROM parsed) AS is_latest
FROM parsed WHERE year IS NOT NULL"""

DISTRICT_TOTAL_SPEND_SQL = f"""WITH {q.PARSED_LEDGER}
SELECT district_id, CAST(coalesce(sum(expenditure), 0) AS DECIMAL(18,2)) AS total, count(*) AS n_rows
FROM parsed WHERE district_id IS NOT NULL GROUP BY district_id"""

DISTRICT_YEAR_SPEND_SQL = f"""WITH {q.PARSED_LEDGER}
SELECT district_id, year, CAST(coalesce(sum(expenditure), 0) AS DECIMAL(18,2)) AS total
FROM parsed WHERE district_id IS NOT NULL AND year IS NOT NULL GROUP BY district_id, year"""

LATEST_INCREMENT_SQL = f"""WITH {q.PARSED_LEDGER}
SELECT district_id,
       arg_max(increment_cum, (year IS NULL, coalesce(year, 0), row_id)) AS increment,
       arg_max_null(year, (year IS NULL, coalesce(year, 0), row_id)) AS latest_year
FROM parsed WHERE district_id IS NOT NULL AND increment_cum IS NOT NULL
GROUP BY district_id"""

DISTRICT_ROLLUP_SQL = f"""WITH {q.ROLLUP}
SELECT district_id, cumulative_expenditure, cumulative_increment, ratio FROM rollup_ratio"""

COMPLETE_LEDGER_ROWS_SQL = f"""WITH {q.PARSED_LEDGER}
SELECT row_id AS record_id, district_id, year, expenditure FROM parsed
WHERE district_id IS NOT NULL AND year IS NOT NULL AND expenditure IS NOT NULL"""

LEDGER_YEAR_SLICE_SQL = f"""WITH {q.PARSED_LEDGER}
SELECT row_id AS record_id, district_id, expenditure, increment_cum FROM parsed
WHERE year = (SELECT max(year) FROM parsed)"""

RATIO_OUTLIER_FILTER_SQL = f"""WITH {q.ROLLUP}
SELECT district_id, ratio FROM rollup_ratio WHERE ratio < 10"""

SPENDING_IN_UNITS_SQL = f"""WITH {q.ROLLUP}
SELECT district_id, CAST(cumulative_expenditure AS DOUBLE) / 1e3 AS spend_k,
       CAST(cumulative_expenditure AS DOUBLE) / 1e6 AS spend_m,
       round_even(CAST(cumulative_expenditure AS DOUBLE) / 1e6, 1) AS spend_m_1
FROM rollup_ratio"""

LATE_FILINGS_SQL = f"""WITH {q.PARSED_LEDGER},
lim AS (
  SELECT *, epoch_us(filed_at) - (epoch_us(make_timestamp(year + 1, 1, 1, 0, 0, 0)) - 1 + 365 * 86400000000) AS late_us
  FROM parsed WHERE year IS NOT NULL AND filed_at IS NOT NULL)
SELECT row_id AS record_id, district_id, year, filed_at,
       CAST(floor(late_us / 86400000000) AS INTEGER) AS days_late
FROM lim WHERE late_us > 0"""

LEDGER_DUPLICATE_AUDIT_SQL = """SELECT min(record_id) AS first_record_id, count(*) AS n_rows,
       count(DISTINCT record_id) AS n_record_ids
FROM tif_ledger
GROUP BY tif_number, tif_name, report_year, total_expenditure, property_tax_increment_cumulative,
         property_tax_revenue, filed_at, notes
HAVING count(*) >= 2"""

MONEY_LABELS_SQL = f"""WITH {q.ROLLUP}
SELECT district_id,
       '$' || format('{{:,.0f}}', CAST(cumulative_expenditure AS DOUBLE)) AS dollars,
       '$' || format('{{:.1f}}', CAST(cumulative_expenditure AS DOUBLE) / 1e6) || 'M' AS millions,
       '$' || format('{{:.0f}}', CAST(cumulative_expenditure AS DOUBLE) / 1e3) || 'k' AS thousands
FROM rollup_ratio"""

REPEAT_SPENDING_IMPACT_SQL = f"""WITH reports AS (
  SELECT {q.norm_id('tif_number')} AS district_id, {q.money('total_expenditure')} AS expenditure, count(*) AS copies
  FROM tif_ledger
  GROUP BY tif_number, tif_name, report_year, total_expenditure, property_tax_increment_cumulative,
           property_tax_revenue, filed_at, notes)
SELECT district_id, CAST(coalesce(sum(expenditure * copies), 0) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(sum(expenditure), 0) AS DECIMAL(18,2)) AS total_once, CAST(sum(copies - 1) AS BIGINT) AS n_extra
FROM reports WHERE district_id IS NOT NULL GROUP BY district_id"""


def _name_key(name: str) -> str:
    return f"nullif({q.trim(f"regexp_replace({q.norm_name(name)}, ' TIF$', '')")}, '')"


LEDGER_ID_REPAIR_SQL = f"""WITH bounds AS (
  SELECT {q.norm_id('ref')} AS district_id, {_name_key('name')} AS name_key
  FROM (SELECT ref, name FROM district_bounds UNION ALL SELECT ref, name FROM district_bounds_retired)),
ledger AS (
  SELECT record_id, {q.norm_id('tif_number')} AS district_id, {_name_key('tif_name')} AS name_key FROM tif_ledger)
SELECT record_id, district_id,
       (SELECT count(DISTINCT b.district_id) FROM bounds b WHERE b.name_key = l.name_key) AS n_candidates,
       (SELECT CASE WHEN count(DISTINCT b.district_id) = 1 THEN min(b.district_id) END
        FROM bounds b WHERE b.name_key = l.name_key) AS proposed_id
FROM ledger l
WHERE district_id IS NULL OR district_id NOT IN (SELECT district_id FROM bounds WHERE district_id IS NOT NULL)"""

ROLLUP_AS_FILED_SQL = f"""WITH {q.PARSED_LEDGER},
filed AS (SELECT *, CAST(year(filed_at) AS INTEGER) AS y FROM parsed WHERE district_id IS NOT NULL AND filed_at IS NOT NULL),
states AS (
  SELECT d.district_id, CAST(g.y AS INTEGER) AS filed_by
  FROM (SELECT district_id, min(y) AS first FROM filed GROUP BY district_id) d,
       (SELECT unnest(range(min(y), max(y) + 1)) AS y FROM filed) g WHERE g.y >= d.first),
known AS (
  SELECT s.district_id, s.filed_by, CAST(coalesce(sum(f.expenditure), 0) AS DECIMAL(18,2)) AS cumulative_expenditure,
         arg_max(f.increment_cum, (f.year IS NULL, coalesce(f.year, 0), f.row_id))
           FILTER (WHERE f.increment_cum IS NOT NULL) AS cumulative_increment
  FROM states s JOIN filed f ON f.district_id = s.district_id AND f.y <= s.filed_by GROUP BY ALL)
SELECT *, CAST(cumulative_expenditure AS DOUBLE) / nullif(CAST(cumulative_increment AS DOUBLE), 0) AS ratio FROM known"""
