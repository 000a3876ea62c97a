"""Stacking sources and keeping one row per key by an explicit priority."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(dfs, cols, rank_col: str = "source_rank") -> DataFrame:
    """Stack sources by column name, keeping duplicates, tagging each row's source rank (1, 2, ...)."""
    tagged = [df.select(*cols).withColumn(rank_col, F.lit(i + 1)) for i, df in enumerate(dfs)]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def dedup_keep_first(df: DataFrame, keys, order, count_alias: str | None = None) -> DataFrame:
    """The whole first row per key by ``order`` (ascending), optionally with the key's row count.

    Planned as a ``min_by`` aggregation: every task keeps its own best row per key
    before the shuffle, so a key with very many rows is never sorted or gathered.
    """
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    aggs = [F.min_by(F.struct(*[F.col(c) for c in others]), rank).alias("_row")]
    if count_alias:
        aggs.append(F.count("*").alias(count_alias))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in others],
                      *([count_alias] if count_alias else []))
