"""Exact quantiles, quantile bins and right-closed cuts.

Quantiles are linearly interpolated at position ``p(n-1)`` over the sorted values,
as in the usual "linear" definition. They are read off ranks, so no task ever holds
all values of a group:

1. Values are reduced to a frequency table (one row per distinct value, built with
   partial aggregation), so a value repeated many times is one row.
2. A large table is dealt into ranges by range partitioning. The ranges' row counts, summed
   in order, tell how many rows lie before each range. The work stays in proportion to the distinct values.
3. Only the ranges that hold a wanted rank are sorted, and the values at these ranks are taken.
   A table of up to ``RANGE_VALUES`` values is a single range.

Where ``p(n-1)`` is integral (checked exactly, on rational probabilities) the
quantile is the data value at that rank, so floating-point noise in the position
never nudges an edge off the value it should equal and never moves that value
into the next bin. Otherwise it interpolates between the two neighbouring ranks.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialize


RANGE_VALUES = 100_000


def _fractions(probs):
    """Each probability as a fraction: a simple one if it stands for the same float, else its decimal text."""
    simple = [Fraction(p).limit_denominator(10_000) for p in probs]
    return [f if float(f) == float(p) else Fraction(repr(float(p))) for f, p in zip(simple, probs)]


def _rank_floor(f: Fraction):
    """``floor(f * (n - 1))`` in exact integer arithmetic, and whether it is exact."""
    whole = lambda x: F.lit(Decimal(x)).cast("decimal(18,0)")
    scaled = (F.col("n") - 1).cast("decimal(19,0)") * whole(f.numerator)
    rem = scaled % whole(f.denominator)
    return ((scaled - rem) / whole(f.denominator)).cast("bigint"), rem == 0


def _with_ranks(freq: DataFrame, by: list[str], fracs, range_values: int) -> DataFrame:
    """Distinct values with the span of ranks [_start, _end) they take in their group, and the group's size ``n``.

    Ranges without a rank that ``fracs`` ask for are left out.
    """
    whole = Window.partitionBy(*by)
    running = lambda *order: Window.partitionBy(*by, *order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, 0)
    size = freq.count()
    if size <= range_values:
        ranked = freq.withColumns({"_end": F.sum("_w").over(running("_v")), "n": F.sum("_w").over(whole)})
        return ranked.withColumn("_start", F.col("_end") - F.col("_w"))
    ranged = materialize(freq.repartitionByRange(1 + size // range_values, *by, "_v")
                         .withColumn("_range", F.spark_partition_id()), "value-ranges")
    counts = ranged.groupBy(*by, "_range").agg(F.sum("_w").alias("_count"))
    counts = counts.withColumns({"_last": F.sum("_count").over(running("_range")), "n": F.sum("_count").over(whole)})
    counts = counts.withColumn("_first", F.col("_last") - F.col("_count"))
    asked = [rank for f in fracs for low, _ in [_rank_floor(f)] for rank in (low, low + 1)]
    counts = counts.where(reduce(Column.__or__, [(r >= F.col("_first")) & (r < F.col("_last")) for r in asked]))
    keys = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in (*by, "_range")]
    kept = ranged.alias("r").join(counts.alias("c"), reduce(Column.__and__, keys)).select("r.*", "c.n", "c._first")
    return (kept.withColumn("_end", F.col("_first") + F.sum("_w").over(running("_range", "_v")))
            .withColumn("_start", F.col("_end") - F.col("_w")))


def exact_quantiles(df: DataFrame, col: str, probs, by=(), out: str = "q",
                    weight: str | None = None, range_values: int = RANGE_VALUES) -> DataFrame:
    """Exact interpolated quantiles of ``col`` (nulls ignored), one row per group of ``by``.

    Returns the ``by`` columns, ``out`` (an array aligned with ``probs``) and ``n``
    (the number of non-null values). With ``weight``, each row counts that many
    times. Groups without values are absent, so without ``by`` the result is a
    single row, or none when there are no values. ``range_values`` is the number of distinct
    values that are sorted together; it changes how work is split, never the result. For several columns at
    once, stack them with their names (see :func:`stack_columns`) and group by the name.
    """
    by = list(by)
    fracs = _fractions(probs)
    w = F.col(weight) if weight else F.lit(1)
    freq = materialize(df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("_v"))
                       .agg(F.sum(w).cast("bigint").alias("_w")).where(F.col("_w") > 0), "value-counts")
    holds = lambda rank: F.max(F.when((rank >= F.col("_start")) & (rank < F.col("_end")), F.col("_v")))
    ranks = [_rank_floor(f) for f in fracs]
    values = [holds(rank).alias(f"_x{i}_{side}") for i, (low, _) in enumerate(ranks) for side, rank in enumerate((low, low + 1))]
    found = (_with_ranks(freq, by, fracs, range_values).groupBy(*by).agg(F.max("n").alias("n"), *values)
             .where(F.col("n").isNotNull()))
    edges = []
    for i, (low, exact) in enumerate(ranks):
        pos = F.lit(float(probs[i])) * (F.col("n") - 1).cast("double")
        low = low.cast("double")
        lo_v, hi_v = F.col(f"_x{i}_0"), F.col(f"_x{i}_1")
        interp = (low + 1 - pos) * lo_v + (pos - low) * hi_v
        edges.append(F.when(exact | (lo_v == hi_v), lo_v).otherwise(interp))
    return found.select(*by, F.array(*edges).alias(out), F.col("n").cast("bigint").alias("n"))


def stack_columns(df: DataFrame, columns, name: str = "column", value: str = "value", keep=()) -> DataFrame:
    """One row per row and column of ``columns``: the column's name and its value as a double."""
    cells = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(*keep, F.inline(cells))


def quantile_value(df: DataFrame, col: str, p: float):
    """One exact quantile of ``col`` as a scalar column (null when there are no values)."""
    return exact_quantiles(df, col, [p]).select(F.col("q")[0]).scalar()


def quantile_edges(df: DataFrame, col: str, q: int = 5, by=()) -> DataFrame:
    """The ``q + 1`` edges at 0, 1/q, ..., 1 (see :func:`exact_quantiles`)."""
    return exact_quantiles(df, col, [i / q for i in range(q + 1)], by=by, out="edges")


def has_repeats(edges: Column) -> Column:
    """True when two neighbouring edges are equal."""
    return F.exists(F.sequence(F.lit(1), F.size(edges) - 1),
                    lambda i: F.element_at(edges, i) == F.element_at(edges, i + 1))


def cut_by_edges(value: Column, edges, fail_on_repeats: bool = False) -> Column:
    """Right-closed bin number: ``k`` when ``edge[k-1] < v <= edge[k]``; the lowest edge goes to bin 1.

    Values below the lowest or above the highest edge, and nulls, give null.
    ``edges`` is an array column or a list of numbers.
    """
    e = edges if isinstance(edges, Column) else F.array(*[F.lit(float(x)) for x in edges])
    v = value.cast("double")
    inside = (v >= F.element_at(e, 1)) & (v <= F.element_at(e, -1))
    b = F.when(inside, F.greatest(F.lit(1), F.size(F.filter(e, lambda x: x < v)))).cast("int")
    if fail_on_repeats:
        b = F.when(has_repeats(e), F.raise_error(F.lit("quantile bin edges repeat; bins are not distinct"))
                   .cast("int")).otherwise(b)
    return b


def quantile_bins(df: DataFrame, col: str, q: int = 5, out: str = "bin") -> DataFrame:
    """Label rows by the quantile bin of ``col``; equal values always share a bin.

    Edges come from :func:`quantile_edges` over the same rows; repeated edges fail
    the job. Adds ``out`` and the bin's bounds as ``<out>_low`` / ``<out>_high``.
    """
    edges = quantile_edges(df, col, q).select("edges").scalar()
    with_edges = df.withColumn("_edges", edges)
    b = cut_by_edges(F.col(col), F.col("_edges"), fail_on_repeats=True)
    return (with_edges.withColumn(out, b)
            .withColumn(f"{out}_low", F.element_at(F.col("_edges"), F.col(out)))
            .withColumn(f"{out}_high", F.element_at(F.col("_edges"), F.col(out) + 1))
            .drop("_edges"))


def approx_quantiles(df: DataFrame, col: str, probs, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles for very large inputs, one row per probability: the value at the rank
    nearest to ``p(n-1)``.

    ``percentile_approx`` keeps a mergeable summary per task, so memory stays
    bounded however many rows there are; its rank error is at most ``n / accuracy``.
    The first and last probabilities, when 0 and 1, are the exact minimum and maximum.
    """
    v = F.col(col).cast("double")
    n = df.where(F.col(col).isNotNull()).count()
    # The summary looks up rank ceil(share * n), counted from 1.
    shares = [min(1.0, (round(p * (n - 1)) + 0.5) / n) if n else 0.0 for p in probs]
    agg = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(v, F.array(*[F.lit(share) for share in shares]), accuracy).alias("a"),
        F.min(v).alias("lo"), F.max(v).alias("hi"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("a").alias("value"))
    rows = agg.select("lo", "hi", F.inline(pairs))
    value = (F.when(F.col("prob") == 0, F.col("lo")).when(F.col("prob") == 1, F.col("hi"))
             .otherwise(F.col("value")))
    return rows.select("prob", value.alias("value"))
