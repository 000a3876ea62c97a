"""Order-aware and reshaping aggregations.

Spark rows have no order, so "first" and "last" always take an explicit ordering.
``max_by`` / ``min_by`` are partial aggregates: each task keeps only its running
winner, so no group is ever sorted or collected whole.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(order):
    """Sort key that puts a null first ordering column after every value.

    ``order`` is a sequence of column names; the first is the period (such as the
    year) and the rest break ties.
    """
    first, *rest = order
    return F.struct(F.col(first).isNull(), F.coalesce(F.col(first), F.lit(0)), *[F.col(c) for c in rest])


def recency(period, tie) -> Column:
    """A period and a long that breaks ties as one number, with a null period after all others.

    Unlike a struct, a decimal fits the fixed-width buffers of hash aggregation, so
    ``max_by`` over it never sorts the rows.
    """
    digits = lambda c, low: F.col(c).cast("decimal(20,0)") + F.lit(Decimal(low))
    scaled = F.coalesce(digits(period, 1 << 31), F.lit(Decimal(1 << 33))) * F.lit(Decimal(10 ** 16))
    return (scaled.cast("decimal(32,0)") * F.lit(Decimal(10000)) + digits(tie, 1 << 63)).cast("decimal(38,0)")


def group_sum(df: DataFrame, keys, value, alias: str = "total") -> DataFrame:
    """Total per group; a group whose values are all null sums to 0."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0)).alias(alias))


def latest_non_null(df: DataFrame, keys, value: str, order, value_alias: str | None = None,
                    order_alias: str | None = None) -> DataFrame:
    """Per group, the last non-null ``value`` by ``order``, and that row's period.

    ``order`` names a whole-numbered period and a long that breaks ties. Groups whose values
    are all null are left out.
    """
    key = recency(*order)
    aggs = [F.max_by(F.col(value), key).alias(value_alias or value)]
    if order_alias:
        aggs.append(F.max_by(F.col(order[0]), key).alias(order_alias))
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(*aggs)


def latest_snapshot(df: DataFrame, keys, order, cols) -> DataFrame:
    """Per group, each column's own last non-null value, so columns may mix periods.

    Also returns ``latest_<period>``, the largest period in the group.
    """
    key = order_key(order)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(c) for c in cols]
    aggs.append(F.max(order[0]).alias(f"latest_{order[0]}"))
    return df.groupBy(*keys).agg(*aggs)


def dense_group_sum(df: DataFrame, period: str, category: str, categories, value: str,
                    alias: str = "total") -> DataFrame:
    """Total per period and category, with every category present for every period.

    The categories are a short fixed list, so each period row is expanded with an
    inline array rather than a join; empty combinations give 0.
    """
    sums = (df.groupBy(period)
            .agg(*[F.sum(F.when(F.col(category) == F.lit(c), F.col(value))).alias(f"_c{i}")
                   for i, c in enumerate(categories)]))
    pairs = F.array(*[F.struct(F.lit(c).alias(category), F.col(f"_c{i}").alias(alias))
                      for i, c in enumerate(categories)])
    out = sums.select(period, F.inline(pairs))
    return out.withColumn(alias, F.coalesce(F.col(alias), F.lit(0)))


def pivot_wide(df: DataFrame, index: str, column: str, labels, value: str, names=None,
               fill=None) -> DataFrame:
    """One row per ``index`` with one column per label; pairs must be unique.

    Labels are given explicitly, so Spark does not scan for distinct values and
    every column exists even when a label never occurs.
    """
    names = names or [str(v) for v in labels]
    wide = df.groupBy(index).pivot(column, list(labels)).agg(F.first(value))
    wide = wide.toDF(index, *names)
    if fill is not None:
        wide = wide.select(index, *[F.coalesce(F.col(n), F.lit(fill).cast(df.schema[value].dataType)).alias(n)
                                    for n in names])
    return wide
