"""Pairs of similar names by their runs of three characters, without comparing all pairs.

Two sets of runs with a share of at least ``s`` in common must meet in the first few runs of each when runs are put in one
order. With the rarest first, few names meet by chance; only these pairs are compared in full. A pair may meet in several
runs and is kept at the first of them, so pairs are neither gathered nor sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pieces(name: Column) -> Column:
    """The different runs of three characters of a name; a shorter name is its own only run, an empty one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - 2, F.lit(1)))
    return F.when(F.char_length(name) > 0, F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))
                  ).otherwise(F.array().cast("array<string>"))


def similar_pairs(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """(left_name, right_name, similarity) where runs in both over runs in either is ``least`` or more.

    Both tables have a column ``name`` of different names. ``least`` lies above 0 and is at most 1.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity must lie above 0 and be at most 1")
    sides = left.select("name", F.lit(0).alias("side")).unionByName(right.select("name", F.lit(1).alias("side")))
    runs = sides.select("name", "side", F.explode(pieces(F.col("name"))).alias("run"))
    ranked = runs.join(runs.groupBy("run").agg(F.count("*").alias("n")), "run")
    size = F.size("runs")
    # Rounding must not shorten the part that has to meet.
    first = size - F.ceil(size * F.lit(least) - 1e-9) + 1
    names = ranked.groupBy("name", "side").agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("runs")).select(
        "name", "side", F.col("runs.run").alias("runs"), first.cast("int").alias("first"))
    names = names.select("name", "side", "runs", F.posexplode(F.slice("runs", F.lit(1), F.col("first"))).alias("place", "key"))
    one, two = (names.where(F.col("side") == s).select(F.col("name").alias(f"{n}_name"), F.col("runs").alias(f"{n}_runs"),
                                                       F.col("place").alias(f"{n}_place"), "key")
                for s, n in enumerate(("left", "right")))
    sizes = F.size("left_runs") + F.size("right_runs")
    # At the first run in common, all others in common come after it on both sides.
    most = F.least(F.size("left_runs") - F.col("left_place"), F.size("right_runs") - F.col("right_place"))
    earlier = [F.slice(f"{n}_runs", F.lit(1), F.col(f"{n}_place")) for n in ("left", "right")]
    met = one.join(two, "key").where((most >= F.lit(least) * (sizes - most) - 1e-9) & ~F.arrays_overlap(*earlier))
    common = F.size(F.array_intersect("left_runs", "right_runs"))
    return met.select("left_name", "right_name", (common / (sizes - common)).alias("similarity")).where(F.col("similarity") >= least)
