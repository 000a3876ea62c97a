"""Per-group distribution summaries: describe, box-plot statistics and outliers.

Quartiles come from :func:`exact_quantiles` per group. Whiskers need each row
compared with its group's fences, so the per-group statistics (one row per
group) are joined back to the rows on the group key and reduced again with
conditional ``min`` / ``max``; both steps are ordinary distributed aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.quantiles import exact_quantiles


def group_describe(df: DataFrame, by, value: str) -> DataFrame:
    """Count, mean, median and quartiles of ``value`` for each non-empty group."""
    by = list(by)
    rows = df.where(F.col(value).isNotNull())
    basic = rows.groupBy(*by).agg(F.count("*").alias("n"), F.avg(F.col(value).cast("double")).alias("mean"))
    qs = exact_quantiles(rows, value, [0.25, 0.5, 0.75], by=by)
    return basic.join(qs.drop("n"), by).select(
        *by, "n", "mean", F.col("q")[1].alias("median"), F.col("q")[0].alias("q25"), F.col("q")[2].alias("q75"))


def box_stats(df: DataFrame, by, value: str, whisker: float = 1.5) -> DataFrame:
    """Describe columns plus whiskers and the number of outliers per group.

    Fences are ``q25 - 1.5 IQR`` and ``q75 + 1.5 IQR``. Each whisker is the furthest
    value within its fence, but never inside the box (the low whisker is at most
    q25, the high one at least q75). Outliers lie strictly beyond the whiskers.
    """
    by = list(by)
    desc = group_describe(df, by, value)
    iqr = F.col("q75") - F.col("q25")
    fenced = desc.withColumn("_lo", F.col("q25") - F.lit(whisker) * iqr).withColumn(
        "_hi", F.col("q75") + F.lit(whisker) * iqr)
    v = F.col(value).cast("double")
    rows = df.where(F.col(value).isNotNull()).select(*by, v.alias("_v"))
    reach = (rows.join(fenced.select(*by, "_lo", "_hi"), by)
             .groupBy(*by)
             .agg(F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("_wl"),
                  F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("_wh"),
                  F.count(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), 1))
                  .alias("n_outliers")))
    out = fenced.join(reach, by)
    return out.select(*by, "n", "mean", "median", "q25", "q75",
                      F.least(F.coalesce(F.col("_wl"), F.col("q25")), F.col("q25")).alias("whisker_low"),
                      F.greatest(F.coalesce(F.col("_wh"), F.col("q75")), F.col("q75")).alias("whisker_high"),
                      F.col("n_outliers").cast("bigint").alias("n_outliers"))


def box_outliers(df: DataFrame, by, value: str, whisker: float = 1.5) -> DataFrame:
    """Rows of ``df`` whose ``value`` lies strictly beyond their group's fences, with ``side``."""
    by = list(by)
    qs = exact_quantiles(df.where(F.col(value).isNotNull()), value, [0.25, 0.75], by=by)
    iqr = F.col("q")[1] - F.col("q")[0]
    fences = qs.select(*by, (F.col("q")[0] - F.lit(whisker) * iqr).alias("_lo"),
                       (F.col("q")[1] + F.lit(whisker) * iqr).alias("_hi"))
    v = F.col(value)
    side = F.when(v < F.col("_lo"), "low").when(v > F.col("_hi"), "high")
    return (df.join(fences, by).withColumn("side", side).where(F.col("side").isNotNull())
            .drop("_lo", "_hi"))
