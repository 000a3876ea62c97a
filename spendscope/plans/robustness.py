"""Do the report's findings hold? Other readings of the income brackets, errors that allow for districts which share an
area, intervals for both spending gaps, and the year in which the yearly gap changed.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import scale_units
from spendscope.operators.bootstrap import drawn_medians, drawn_sums, in_blocks
from spendscope.operators.quantiles import cut_by_edges, exact_quantiles
from spendscope.operators.regression import ols_fit, ols_significance, t_p_value
from spendscope.plans.areas import COUNTS
from spendscope.plans.trend import TREND_SQL, income_lookup
from spendscope.session import materialize

# Dollars at the low end, middle and high end of the five income brackets.
BRACKET_AMOUNTS = {
    "L": (0.0, 25000.0, 50000.0, 75000.0, 125000.0),
    "M": (12500.0, 37500.0, 62500.0, 100000.0, 175000.0),
    "H": (25000.0, 50000.0, 75000.0, 125000.0, 225000.0),
}


def _metric_rows(di: DataFrame, limit: float, *keep: str) -> DataFrame:
    """The rows of both fits: metric, x (income in thousands) and y."""
    y = F.array(F.struct(F.lit("spending").alias("metric"), scale_units("cumulative_expenditure", 1e6).alias("y")),
                F.struct(F.lit("ratio").alias("metric"), F.when(F.col("ratio") < limit, F.col("ratio")).alias("y")))
    return di.select(*keep, (F.col("income") / 1000.0).alias("x"), F.inline(y)).where("x is not null and y is not null")


def _both_metrics(found: DataFrame, other: DataFrame) -> DataFrame:
    """``found`` with a row for every key of ``other``, also where a fit had no rows; ``n`` is then 0."""
    keys = other.columns
    return other.join(found, keys, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def bracket_sensitivity(di: DataFrame, snapshot: DataFrame, limit: float = 10.0) -> DataFrame:
    """Both fits under every choice of low end, middle or high end for the five income brackets.

    ``snapshot`` has the latest bracket counts of every area name. Scenarios are named by five letters, lowest bracket first.
    """
    spark = di.sparkSession
    scenarios = [("".join(letters), *[BRACKET_AMOUNTS[letter][i] for i, letter in enumerate(letters)])
                 for letters in product(BRACKET_AMOUNTS, repeat=len(COUNTS))]
    amounts = [f"a{i}" for i in range(len(COUNTS))]
    table = F.array(*[F.struct(F.lit(name).alias("scenario"), *[F.lit(v).alias(a) for a, v in zip(amounts, values)])
                      for name, *values in scenarios])
    rows = di.select("area_name", "cumulative_expenditure", "ratio").join(snapshot.select("area_name", *COUNTS), "area_name")
    rows = rows.select("*", F.inline(table))
    weighted = sum((F.col(c).cast("double") * F.col(a) for c, a in zip(COUNTS, amounts)), F.lit(0.0))
    total = sum((F.coalesce(c, F.lit(0)) for c in COUNTS), F.lit(0)).cast("double")
    rows = _metric_rows(rows.withColumn("income", F.try_divide(weighted, total)), limit, "scenario")
    fits = ols_significance(ols_fit(rows, F.col("x"), F.col("y"), by=["metric", "scenario"]))
    names = spark.createDataFrame([(metric, name) for metric in ("spending", "ratio") for name, *_ in scenarios],
                                  "metric string, scenario string")
    return _both_metrics(fits.select("metric", "scenario", "n", "slope", "r", "p", "verdict"), names)


def clustered_slopes(di: DataFrame, limit: float = 10.0) -> DataFrame:
    """Both fits with standard errors that allow districts of one area to be alike.

    Products of income and residual are summed per area before they are squared, so an area counts as one piece of evidence.
    """
    rows = _metric_rows(di, limit, "area_id")
    fit = rows.groupBy("metric").agg(
        F.count("*").alias("n"), F.countDistinct("area_id").alias("n_areas"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.regr_slope("y", "x").alias("slope"), F.regr_sxx("y", "x").alias("sxx"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    centred = F.col("x") - F.col("mx")
    areas = rows.join(fit, "metric").groupBy("metric", "area_id").agg(
        F.sum(centred * (F.col("y") - F.col("my") - F.col("slope") * centred)).alias("score"))
    spread = areas.groupBy("metric").agg(F.sum(F.col("score") ** 2).alias("spread"))
    n, g = F.col("n"), F.col("n_areas")
    error = F.when(F.col("varies") & (g >= 3), F.sqrt(g / (g - 1) * (n - 1) / (n - 2) * F.col("spread")) / F.col("sxx"))
    out = fit.join(spread, "metric").withColumn("std_error", error).withColumn("t", F.try_divide("slope", "std_error"))
    out = out.withColumn("p", t_p_value(F.col("t"), g - 1))
    verdict = (F.when(F.col("p") < 0.01, "significant").when(F.col("p") > 0.05, "not significant")
               .when(F.col("p").isNotNull(), "inconclusive"))
    metrics = di.sparkSession.createDataFrame([("spending",), ("ratio",)], "metric string")
    out = _both_metrics(out.select("metric", "n", "n_areas", "slope", "std_error", "t", "p", verdict.alias("verdict")), metrics)
    return out.withColumn("n_areas", F.coalesce("n_areas", F.lit(0)).cast("long"))


def gap_intervals(di: DataFrame, ledger: DataFrame, median_gap: DataFrame, growth: DataFrame, start: int, end: int,
                  n_draws: int = 2000) -> DataFrame:
    """A 95% bootstrap interval over districts for the median spending gap and for the growth of the yearly gap.

    ``median_gap`` and ``growth`` are the one-row results over all districts. Rows keep the income tail or tier that they have
    there; each draw counts a district's rows as often as it takes the district.
    """
    edges = exact_quantiles(di, "income", [1 / 3, 2 / 3]).select("q").scalar()
    tail = lambda inside: F.sum(F.when(inside & F.col("cumulative_expenditure").isNotNull(), 1).otherwise(0))
    districts = di.withColumn("_e", edges).groupBy("district_id").agg(
        F.max(scale_units("cumulative_expenditure", 1e6).cast("double")).alias("v"),
        tail(F.col("income") >= F.col("_e")[1]).alias("high"), tail(F.col("income") <= F.col("_e")[0]).alias("low"))

    complete = ledger.where("district_id is not null and year is not null and expenditure is not null")
    rows = (complete.groupBy("district_id", "year").agg(F.sum("expenditure").cast("double").alias("spend"), F.count("*").alias("rows"))
            .join(income_lookup(di), "district_id"))
    edges = exact_quantiles(rows, "income", [0.0, 1 / 3, 2 / 3, 1.0], weight="rows").select("q").scalar()
    tiered = rows.withColumn("_e", edges).withColumn("tier", cut_by_edges(F.col("income"), F.col("_e")))
    cells = {"low_start": (start, 1), "high_start": (start, 3), "low_end": (end, 1), "high_end": (end, 3)}
    spent = tiered.where(F.col("year").isin(start, end)).groupBy("district_id").agg(*[
        F.sum(F.when((F.col("year") == year) & (F.col("tier") == tier), F.col("spend"))).alias(name)
        for name, (year, tier) in cells.items()])

    # A district's spending is the same in all its matched rows, so districts can be numbered in its order.
    units = districts.join(spent, "district_id", "left").fillna(0.0, list(cells)).withColumn("key", F.struct("v", "district_id"))
    blocks, taken = in_blocks(units, "key", n_draws)
    sums = materialize(drawn_sums(blocks, taken, ["high", "low", *cells]), "drawn-sums")
    ratio = lambda high, low: F.when(F.col(low) > 0, F.col(high) / F.col(low))
    medians = drawn_medians(blocks, taken, sums, "v", ["high", "low"])
    drawn = medians.select(F.lit("median gap").alias("measure"), ratio("high", "low").alias("value"))
    # Decimals add up to the same sum in any order.
    gaps = sums.groupBy("draw").agg(*[F.sum(F.col(c).cast("decimal(28,2)")).cast("double").alias(c) for c in cells]).select(
        ratio("high_start", "low_start").alias("a"), ratio("high_end", "low_end").alias("b"))
    drawn = drawn.unionByName(gaps.select(F.lit("gap growth").alias("measure"), F.when(F.col("a") != 0, F.col("b") / F.col("a")).alias("value")))

    bounds = exact_quantiles(drawn, "value", [0.025, 0.975], by=["measure"])
    estimates = median_gap.select(F.lit("median gap").alias("measure"), F.col("gap").alias("estimate")).unionByName(
        growth.select(F.lit("gap growth").alias("measure"), F.col("change").alias("estimate")))
    known = lambda i: F.when(F.col("estimate").isNotNull(), F.col("q")[i])
    return estimates.join(bounds, "measure", "left").select("measure", "estimate", known(0).alias("low"), known(1).alias("high"))


def gap_breaks(trend: DataFrame) -> DataFrame:
    """Every year at which the yearly gap may have moved to a new level, and how well such a break explains the gaps.

    Only years in which both tiers spent count, with two of them at least on either side of a break.
    """
    tier = lambda number: F.sum(F.when(F.col("tier") == number, F.col("expenditure"))).cast("double")
    years = (trend.groupBy("year").agg(tier(3).alias("high"), tier(1).alias("low")).where("year is not null and high > 0 and low > 0")
             .select("year", F.log(F.col("high") / F.col("low")).alias("g")))
    # One row per year, so a single task sorts a short list.
    everything, before = Window.partitionBy(), Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    centred = years.withColumns({"mean": F.avg("g").over(everything), "n": F.count("*").over(everything),
                                 "varies": F.min("g").over(everything) < F.max("g").over(everything)})
    centred = centred.withColumn("c", F.col("g") - F.col("mean"))
    sides = centred.withColumns({"k": F.count("*").over(before), "sum_before": F.sum("c").over(before),
                                 "total": F.sum(F.col("c") ** 2).over(everything)}).where("k >= 2 and n - k >= 2")
    # Deviations from the overall mean add up to 0, so both sides have the same sum but for the sign.
    explained = F.col("sum_before") ** 2 * (1 / F.col("k") + 1 / (F.col("n") - F.col("k")))
    level = lambda shift: F.exp(F.col("mean") + shift)
    out = sides.select("year", level(F.col("sum_before") / F.col("k")).alias("gap_before"),
                       level(-F.col("sum_before") / (F.col("n") - F.col("k"))).alias("gap_after"),
                       F.when(F.col("varies"), F.greatest(1 - explained / F.col("total"), F.lit(0.0))).alias("unexplained"))
    best = F.min(F.struct("unexplained", "year")).over(everything)
    return out.withColumn("best", best["year"]).select(
        "year", "gap_before", "gap_after", "unexplained",
        (F.col("unexplained").isNotNull() & (F.col("year") == F.col("best"))).alias("is_break"))


# Reference statement over the raw tables, used by the tests.

GAP_BREAK_SQL = f"""WITH {TREND_SQL},
gaps AS (
  SELECT year, ln(CAST(sum(expenditure) FILTER (WHERE tier = 3) AS DOUBLE) / CAST(sum(expenditure) FILTER (WHERE tier = 1) AS DOUBLE)) AS g
  FROM tier_trend WHERE year IS NOT NULL GROUP BY year
  HAVING sum(expenditure) FILTER (WHERE tier = 3) > 0 AND sum(expenditure) FILTER (WHERE tier = 1) > 0),
breaks AS (
  SELECT b.year, avg(g.g) FILTER (WHERE g.year < b.year) AS m1, avg(g.g) FILTER (WHERE g.year >= b.year) AS m2,
         coalesce(var_pop(g.g) FILTER (WHERE g.year < b.year) * count(*) FILTER (WHERE g.year < b.year), 0)
         + var_pop(g.g) FILTER (WHERE g.year >= b.year) * count(*) FILTER (WHERE g.year >= b.year) AS within,
         var_pop(g.g) * count(*) AS total
  FROM gaps b, gaps g GROUP BY b.year
  HAVING count(*) FILTER (WHERE g.year < b.year) >= 2 AND count(*) FILTER (WHERE g.year >= b.year) >= 2)
SELECT year, exp(m1) AS gap_before, exp(m2) AS gap_after, within / total AS unexplained,
       row_number() OVER (ORDER BY within, year) = 1 AS is_break FROM breaks"""
