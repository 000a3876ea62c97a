"""Equity analyses over the matched table: quantiles, bins, distributions per
income quintile, tails and spending-gap medians, and the two regressions.

Every function takes the matched table (one row per district and containing
area, with income and quintile) and returns a small summary; all statistics are
distributed aggregations, with group statistics joined back on the quintile key
where rows must be compared with them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numeric import scale_units
from spendscope.operators.distribution import box_outliers, box_stats, group_describe
from spendscope.operators.quantiles import exact_quantiles, quantile_bins, quantile_value
from spendscope.operators.regression import fitted_line, ols_fit, ols_significance
from spendscope.plans import sqlparts as q
from spendscope.plans.areas import income_ranges
from spendscope.plans.matching import MATCHED_SQL, with_quintiles

QUINTILE_PROBS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
FIT_COLUMNS = ["n", "slope", "intercept", "r", "r2", "p", "x_min", "x_max", "verdict"]


def income_quantiles(di: DataFrame, probs=QUINTILE_PROBS) -> DataFrame:
    """Exact quantiles of matched income at the given probabilities, one row each."""
    qs = exact_quantiles(di, "income", probs)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("q").alias("value"))
    return qs.select(F.inline(pairs))


def income_bins(di: DataFrame, quantiles: int = 5) -> DataFrame:
    """Each matched row's income quantile bin; ties share a bin and repeated edges fail."""
    return quantile_bins(di, "income", quantiles).select("district_id", "area_id", "income", "bin")


def income_tail(di: DataFrame, prob: float = 2 / 3, side: str = "upper") -> DataFrame:
    """Matched rows at or above (upper) or at or below (lower) an income quantile."""
    bound = di.withColumn("threshold", quantile_value(di, "income", prob))
    t = F.col("threshold")
    keep = F.col("income") >= t if side == "upper" else F.col("income") <= t
    return bound.where(keep).select("district_id", "area_id", "income", "threshold")


def analysis_extent(di: DataFrame) -> DataFrame:
    """Number of matched rows and the income range in thousands."""
    k = F.col("income") / 1000.0
    return di.agg(F.count("*").alias("n"), F.min(k).alias("income_k_min"), F.max(k).alias("income_k_max"))


def quintile_describe(di: DataFrame) -> DataFrame:
    """Count, mean, median and quartiles of cumulative spending per income quintile."""
    v = di.withColumn("_v", F.col("cumulative_expenditure").cast("double"))
    return group_describe(v, ["quintile"], "_v")


def spending_by_quintile(di: DataFrame, area_inc: DataFrame) -> DataFrame:
    """The flagship summary: spending in millions per income quintile with box statistics.

    ``income_low`` / ``income_high`` are the quintile's own bin edges;
    ``area_income_range`` is the label of the same-numbered bin over all areas.
    """
    v = di.withColumn("_v", scale_units("cumulative_expenditure", 1e6))
    stats = box_stats(v, ["quintile"], "_v")
    bounds = di.groupBy("quintile").agg(F.first("label").alias("label"), F.first("income_low").alias("income_low"),
                                        F.first("income_high").alias("income_high"))
    ranges = income_ranges(area_inc).select(F.col("bin").alias("quintile"), F.col("label").alias("area_income_range"))
    return (stats.join(bounds, "quintile").join(ranges, "quintile", "left")
            .select("quintile", "label", "income_low", "income_high", "area_income_range", "n", "mean", "median",
                    "q25", "q75", "whisker_low", "whisker_high", "n_outliers"))


def spending_outliers(di: DataFrame) -> DataFrame:
    """Matched rows whose spending in millions lies beyond their quintile's fences."""
    v = di.withColumn("v", scale_units("cumulative_expenditure", 1e6))
    return box_outliers(v, ["quintile"], "v").select("district_id", "area_id", "quintile", "v", "side")


def ratio_by_quintile(di: DataFrame, limit: float = 10.0) -> DataFrame:
    """Ratio distribution per quintile, quintiles recomputed on rows with a ratio below ``limit``."""
    kept = di.where(F.col("ratio") < F.lit(float(limit))).drop("quintile", "label", "income_low", "income_high")
    rebinned = with_quintiles(kept)
    stats = box_stats(rebinned, ["quintile"], "ratio")
    bounds = rebinned.groupBy("quintile").agg(F.first("label").alias("label"),
                                              F.first("income_low").alias("income_low"),
                                              F.first("income_high").alias("income_high"))
    return stats.join(bounds, "quintile").select(
        "quintile", "label", "income_low", "income_high", "n", "mean", "median", "q25", "q75",
        "whisker_low", "whisker_high", "n_outliers")


def median_spending_gap(di: DataFrame) -> DataFrame:
    """Median spending (millions) of the top income third over that of the bottom third."""
    edges = exact_quantiles(di, "income", [1 / 3, 2 / 3]).select("q").scalar()
    v = scale_units("cumulative_expenditure", 1e6)
    bound = di.withColumn("_e", edges)
    # A row in both tails (possible only when the two edges are equal) counts in each.
    tail = F.explode(F.array(F.when(F.col("income") >= F.col("_e")[1], F.lit("high")),
                             F.when(F.col("income") <= F.col("_e")[0], F.lit("low"))))
    tails = bound.select(v.alias("v"), tail.alias("tail")).where(F.col("tail").isNotNull())
    med = exact_quantiles(tails, "v", [0.5], by=["tail"])
    pick = med.agg(F.max(F.when(F.col("tail") == "high", F.col("q")[0])).alias("high_median_m"),
                   F.max(F.when(F.col("tail") == "low", F.col("q")[0])).alias("low_median_m"))
    gap = F.when(F.col("low_median_m") > 0, F.col("high_median_m") / F.col("low_median_m"))
    return pick.select("high_median_m", "low_median_m", gap.alias("gap"))


def spending_vs_income(di: DataFrame) -> DataFrame:
    """OLS of spending in millions on income in thousands, with r, R², p and a verdict."""
    fit = ols_fit(di, F.col("income") / 1000.0, scale_units("cumulative_expenditure", 1e6))
    return ols_significance(fit).select(*FIT_COLUMNS)


def ratio_vs_income(di: DataFrame, limit: float = 10.0) -> DataFrame:
    """The same fit for the ratio, on rows with a ratio present and strictly below ``limit``."""
    kept = di.where(F.col("ratio") < F.lit(float(limit)))
    fit = ols_fit(kept, F.col("income") / 1000.0, F.col("ratio"))
    return ols_significance(fit).select(*FIT_COLUMNS, "t")


def spending_line(di: DataFrame, points: int = 200) -> DataFrame:
    """Predicted spending along an even income grid from the spending-on-income fit."""
    fit = ols_fit(di, F.col("income") / 1000.0, scale_units("cumulative_expenditure", 1e6))
    return fitted_line(fit, points)


def ratio_line(di: DataFrame, limit: float = 10.0, points: int = 200) -> DataFrame:
    """Predicted ratio along an even income grid from the ratio-on-income fit
    (rows with a ratio present and strictly below ``limit``)."""
    kept = di.where(F.col("ratio") < F.lit(float(limit)))
    fit = ols_fit(kept, F.col("income") / 1000.0, F.col("ratio"))
    return fitted_line(fit, points)


# Reference statements over the raw tables, used by the tests.

def _frac(p):
    f = Fraction(p).limit_denominator(10_000)
    return (f.numerator, f.denominator)


INCOME_QUANTILES_SQL = f"""WITH {MATCHED_SQL}
SELECT [0.0, 0.2, 0.4, 0.6, 0.8, 1.0][i + 1] AS prob, value FROM iq"""

INCOME_QUINTILE_BINS_SQL = f"""WITH {MATCHED_SQL}
SELECT district_id, area_id, income, quintile AS bin FROM district_income"""

INCOME_TAIL_DISTRICTS_SQL = f"""WITH {MATCHED_SQL},
{q.quantiles('tq', 'district_income', 'income', [(2, 3)])}
SELECT d.district_id, d.area_id, d.income, tq.value AS threshold
FROM district_income d, tq WHERE d.income >= tq.value"""

ANALYSIS_EXTENT_SQL = f"""WITH {MATCHED_SQL}
SELECT count(*) AS n, min(income / 1000) AS income_k_min, max(income / 1000) AS income_k_max
FROM district_income"""

_DESCRIBE = """SELECT b.quintile, b.n, b.mean, {med} AS median, {q25} AS q25, {q75} AS q75"""

QUINTILE_DESCRIBE_SQL = f"""WITH {MATCHED_SQL},
dv AS (SELECT quintile, CAST(cumulative_expenditure AS DOUBLE) AS v FROM district_income),
{q.quantiles('dq', 'dv', 'v', [(1, 4), (1, 2), (3, 4)], by=('quintile',))},
b AS (SELECT quintile, count(*) AS n, avg(v) AS mean FROM dv GROUP BY quintile)
SELECT b.quintile, b.n, b.mean,
  (SELECT value FROM dq WHERE dq.quintile = b.quintile AND i = 1) AS median,
  (SELECT value FROM dq WHERE dq.quintile = b.quintile AND i = 0) AS q25,
  (SELECT value FROM dq WHERE dq.quintile = b.quintile AND i = 2) AS q75
FROM b"""


def _box_sql(source: str, value: str) -> str:
    return f"""bv AS (SELECT quintile, CAST({value} AS DOUBLE) AS v FROM {source}),
{q.quantiles('bq', 'bv', 'v', [(1, 4), (1, 2), (3, 4)], by=('quintile',))},
bs AS (
  SELECT quintile, max(CASE WHEN i = 0 THEN value END) AS q25, max(CASE WHEN i = 1 THEN value END) AS median,
         max(CASE WHEN i = 2 THEN value END) AS q75 FROM bq GROUP BY quintile),
bf AS (SELECT *, q25 - 1.5 * (q75 - q25) AS lo, q75 + 1.5 * (q75 - q25) AS hi FROM bs),
box AS (
  SELECT f.quintile, count(*) AS n, avg(v.v) AS mean, any_value(f.median) AS median, any_value(f.q25) AS q25,
         any_value(f.q75) AS q75,
         least(coalesce(min(v.v) FILTER (WHERE v.v >= f.lo), any_value(f.q25)), any_value(f.q25)) AS whisker_low,
         greatest(coalesce(max(v.v) FILTER (WHERE v.v <= f.hi), any_value(f.q75)), any_value(f.q75)) AS whisker_high,
         count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS n_outliers
  FROM bv v JOIN bf f ON v.quintile = f.quintile GROUP BY f.quintile)"""


SPENDING_BY_QUINTILE_SQL = f"""WITH {MATCHED_SQL},
sv AS (SELECT *, CAST(cumulative_expenditure AS DOUBLE) / 1e6 AS v_m FROM district_income),
{_box_sql('sv', 'v_m')},
{q.quantiles('aq', 'area_income', 'income', q.QUINTILES)},
ranges AS (
  SELECT CAST(a.i + 1 AS INTEGER) AS bin,
         '$' || CAST(CAST(round_even(a.value / 1000, 0) AS BIGINT) AS VARCHAR) || 'k - $'
           || CAST(CAST(round_even(b.value / 1000, 0) AS BIGINT) AS VARCHAR) || 'k' AS label
  FROM aq a JOIN aq b ON b.i = a.i + 1),
bounds AS (SELECT quintile, any_value(income_low) AS income_low, any_value(income_high) AS income_high
           FROM district_income GROUP BY quintile)
SELECT box.quintile, 'Q' || box.quintile AS label, bounds.income_low, bounds.income_high,
       ranges.label AS area_income_range, box.n, box.mean, box.median, box.q25, box.q75,
       box.whisker_low, box.whisker_high, box.n_outliers
FROM box JOIN bounds ON box.quintile = bounds.quintile LEFT JOIN ranges ON ranges.bin = box.quintile"""

SPENDING_BOX_OUTLIERS_SQL = f"""WITH {MATCHED_SQL},
sv AS (SELECT *, CAST(cumulative_expenditure AS DOUBLE) / 1e6 AS v_m FROM district_income),
{_box_sql('sv', 'v_m')}
SELECT s.district_id, s.area_id, s.quintile, s.v_m AS v, CASE WHEN s.v_m < f.lo THEN 'low' ELSE 'high' END AS side
FROM sv s JOIN bf f ON s.quintile = f.quintile WHERE s.v_m < f.lo OR s.v_m > f.hi"""

RATIO_BY_QUINTILE_SQL = f"""WITH {MATCHED_SQL},
kept AS (SELECT district_id, area_id, income, ratio FROM district_income WHERE ratio < 10),
{q.quantiles('rq', 'kept', 'income', q.QUINTILES)}, {q.edges_array('rq')},
rb AS (SELECT k.*, {q.cut('k.income', 'e')} AS quintile, e[{q.cut('k.income', 'e')}] AS income_low,
              e[{q.cut('k.income', 'e')} + 1] AS income_high FROM kept k, rq_edges),
{_box_sql('rb', 'ratio')},
bounds AS (SELECT quintile, any_value(income_low) AS income_low, any_value(income_high) AS income_high
           FROM rb GROUP BY quintile)
SELECT box.quintile, 'Q' || box.quintile AS label, bounds.income_low, bounds.income_high, box.n, box.mean,
       box.median, box.q25, box.q75, box.whisker_low, box.whisker_high, box.n_outliers
FROM box JOIN bounds ON box.quintile = bounds.quintile"""

MEDIAN_SPENDING_GAP_SQL = f"""WITH {MATCHED_SQL},
{q.quantiles('gq', 'district_income', 'income', [(1, 3), (2, 3)])},
t AS (SELECT max(CASE WHEN i = 0 THEN value END) AS t1, max(CASE WHEN i = 1 THEN value END) AS t2 FROM gq),
m AS (
  SELECT quantile_cont(CAST(cumulative_expenditure AS DOUBLE) / 1e6, 0.5) FILTER (WHERE income >= t2) AS high_median_m,
         quantile_cont(CAST(cumulative_expenditure AS DOUBLE) / 1e6, 0.5) FILTER (WHERE income <= t1) AS low_median_m
  FROM district_income, t)
SELECT high_median_m, low_median_m, CASE WHEN low_median_m > 0 THEN high_median_m / low_median_m END AS gap FROM m"""


def _t_p_sql(r: str, n: str) -> str:
    """Two-sided Student-t p-value for integer degrees of freedom by the finite series."""
    nu = f"({n} - 2)"
    t = f"({r} * sqrt({nu} / (1 - {r} * {r})))"
    th = f"atan(abs({t}) / sqrt({nu}))"
    c2 = f"(cos({th}) * cos({th}))"
    even = (f"sin({th}) * (1 + coalesce(list_sum(list_transform(range(1, CAST({nu} / 2 AS BIGINT)), lambda k: "
            f"exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1) + k * ln({c2})))), 0))")
    odd = (f"(2 / pi()) * ({th} + CASE WHEN {nu} >= 3 THEN sin({th}) * cos({th}) * (1 + coalesce(list_sum("
           f"list_transform(range(1, CAST(({nu} - 1) / 2 AS BIGINT)), lambda k: "
           f"exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5) + k * ln({c2})))), 0)) ELSE 0 END)")
    a = f"(CASE WHEN {nu} % 2 = 0 THEN {even} ELSE {odd} END)"
    return f"(CASE WHEN {r} IS NOT NULL AND abs({r}) < 1 AND {n} >= 3 THEN greatest(0.0, 1 - {a}) END)"


def fit_sql(source: str, x: str, y: str, by: tuple = ()) -> str:
    gb = "".join(f"{b}, " for b in by)
    group = f"GROUP BY {', '.join(by)}" if by else ""
    return f"""fit_raw AS (
  SELECT {gb}count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, min(x) AS x_min, max(x) AS x_max
  FROM (SELECT {gb}CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM {source}) s
  WHERE x IS NOT NULL AND y IS NOT NULL {group}),
fit_r AS (
  SELECT *, CASE WHEN sxx > 0 AND syy > 0 THEN least(1.0, greatest(-1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM fit_raw),
fit AS (
  SELECT {gb}n, CASE WHEN sxx > 0 THEN slope END AS slope, CASE WHEN sxx > 0 THEN intercept END AS intercept,
         r, r * r AS r2, {_t_p_sql('r', 'n')} AS p, x_min, x_max,
         CASE WHEN r IS NOT NULL AND abs(r) < 1 AND n >= 3 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t
  FROM fit_r)"""


_VERDICT = ("CASE WHEN p < 0.01 THEN 'significant' WHEN p > 0.05 THEN 'not significant' "
            "WHEN p IS NOT NULL THEN 'inconclusive' END")

SPENDING_VS_INCOME_SQL = f"""WITH {MATCHED_SQL},
{fit_sql('district_income', 'income / 1000', 'CAST(cumulative_expenditure AS DOUBLE) / 1e6')}
SELECT n, slope, intercept, r, r2, p, x_min, x_max, {_VERDICT} AS verdict FROM fit"""

RATIO_VS_INCOME_SQL = f"""WITH {MATCHED_SQL}, ratio_rows AS (SELECT * FROM district_income WHERE ratio < 10),
{fit_sql('ratio_rows', 'income / 1000', 'ratio')}
SELECT n, slope, intercept, r, r2, p, x_min, x_max, {_VERDICT} AS verdict FROM fit"""

RATIO_FIT_SIGNIFICANCE_SQL = f"""WITH {MATCHED_SQL}, ratio_rows AS (SELECT * FROM district_income WHERE ratio < 10),
{fit_sql('ratio_rows', 'income / 1000', 'ratio')}
SELECT n, t, p, {_VERDICT} AS verdict FROM fit"""

FITTED_LINE_SQL = f"""WITH {MATCHED_SQL},
{fit_sql('district_income', 'income / 1000', 'CAST(cumulative_expenditure AS DOUBLE) / 1e6')}
SELECT CAST(i AS INTEGER) AS i, x_min + i * (x_max - x_min) / 199 AS x,
       intercept + slope * (x_min + i * (x_max - x_min) / 199) AS y
FROM fit, range(0, 200) g(i) WHERE slope IS NOT NULL"""

RATIO_FITTED_LINE_SQL = f"""WITH {MATCHED_SQL}, ratio_rows AS (SELECT * FROM district_income WHERE ratio < 10),
{fit_sql('ratio_rows', 'income / 1000', 'ratio')}
SELECT CAST(i AS INTEGER) AS i, x_min + i * (x_max - x_min) / 199 AS x,
       intercept + slope * (x_min + i * (x_max - x_min) / 199) AS y
FROM fit, range(0, 200) g(i) WHERE slope IS NOT NULL"""
