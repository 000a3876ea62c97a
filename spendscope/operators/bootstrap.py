"""Bootstrap draws with replacement as weights, the same in every run.

A draw takes as many units as there are. Units are numbered in the order of a unique key and dealt into blocks. How many places
of a draw fall into each block is drawn first, and then each block draws its own units. So the weights of a block can be made
wherever its units are, again and again, and neither they nor the units are shuffled per draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialize

#: Units that are drawn from together.
BLOCK_UNITS = 1 << 14


def numbered(df: DataFrame, key: str, out: str = "number", tasks: int = 32) -> DataFrame:
    """Rows numbered from 0 in the order of ``key``, which is unique; no task sorts all of them."""
    ranged = materialize(df.repartitionByRange(tasks, key).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    return ranged.withColumn(out, within).join(before, "_range").withColumn(
        out, (F.col(out) + F.col("_before")).cast("long")).drop("_range", "_before")


class Draws:
    """``count`` draws from ``size`` units in blocks of ``block_units``."""

    def __init__(self, size: int, count: int, seed: int = 42, block_units: int = BLOCK_UNITS):
        self.count, self.seed = count, seed
        starts = np.arange(0, size, block_units)
        self.sizes = np.minimum(block_units, size - starts)
        shares = self.sizes / max(size, 1)
        #: How many places of each draw fall into each block.
        self.places = np.random.default_rng(seed).multinomial(size, shares, count).astype(np.int32) if size else None

    def weights(self, block: int, draw: int) -> np.ndarray:
        """How often a draw takes each unit of a block."""
        units = int(self.sizes[block])
        picks = np.random.default_rng([self.seed, block, draw]).integers(0, units, self.places[draw, block])
        return np.bincount(picks, minlength=units)


def in_blocks(units: DataFrame, key: str, count: int, seed: int = 42,
              block_units: int = BLOCK_UNITS) -> tuple[DataFrame, Draws]:
    """The units with their block and their number in it (from 0), written, and the draws from them."""
    numbers = materialize(numbered(units, key), "units")
    blocks = numbers.withColumn("block", F.floor(F.col("number") / block_units).cast("int")).withColumn(
        "number", (F.col("number") % block_units).cast("int"))
    return blocks, Draws(numbers.count(), count, seed, block_units)


def draws(units: DataFrame, key: str, count: int, seed: int = 42) -> DataFrame:
    """(draw, key, weight): how often each of ``count`` draws takes a unit; units taken never have no row."""
    blocks, drawn = in_blocks(units.select(key), key, count, seed)

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        rows, block = rows.sort_values("number"), int(rows["block"].iloc[0])
        weights = np.array([drawn.weights(block, draw) for draw in range(drawn.count)])
        draw, unit = np.nonzero(weights)
        return pd.DataFrame({"draw": draw, key: pd.Series(rows[key].to_numpy(object)[unit], dtype=object),
                             "weight": weights[draw, unit]})

    kind = units.schema[key].dataType.simpleString()
    return blocks.groupBy("block").applyInPandas(weigh, f"draw int, `{key}` {kind}, weight long")


def drawn_sums(blocks: DataFrame, drawn: Draws, columns: list[str]) -> DataFrame:
    """(block, draw, *columns): sums of the columns over the units of a block, each as often as the draw takes it."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows, block = rows.sort_values("number"), int(rows["block"].iloc[0])
        values = rows[columns].to_numpy(float)
        sums = np.array([drawn.weights(block, draw) @ values for draw in range(drawn.count)])
        return pd.DataFrame(sums, columns=columns).assign(block=block, draw=np.arange(drawn.count))

    return blocks.select("block", "number", *columns).groupBy("block").applyInPandas(
        add, ", ".join(["block int", "draw int", *(f"`{c}` double" for c in columns)]))


def drawn_medians(blocks: DataFrame, drawn: Draws, sums: DataFrame, value: str, rows: list[str]) -> DataFrame:
    """(draw, *rows): each draw's median of ``value`` over rows, of which every unit has as many as the columns ``rows`` tell.

    Units must be numbered in the order of ``value``, and ``sums`` come from :func:`drawn_sums`. The rows of the
    blocks before tell which block holds a median, and only these blocks are drawn again.
    """
    counts = sums.select("block", "draw", F.inline(F.array(*[
        F.struct(F.lit(i).alias("group"), F.col(c).cast("long").alias("n")) for i, c in enumerate(rows)])))
    own = Window.partitionBy("draw", "group")
    counts = counts.withColumns({"last": F.sum("n").over(own.orderBy("block")), "total": F.sum("n").over(own)})
    middle = F.explode(F.array(F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)))
    asked = counts.where("n > 0").select("block", "draw", "group", (F.col("last") - F.col("n")).alias("before"), "n", middle.alias("rank"))
    asked = asked.withColumn("rank", F.col("rank") - F.col("before")).where("rank >= 0 and rank < n").select("block", "draw", "group", "rank")

    def find(units: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame({"draw": [], "group": [], "value": []})
        units, block = units.sort_values("number"), int(asked["block"].iloc[0])
        values, times, found = units[value].to_numpy(), units[rows].to_numpy(), []
        for draw, some in asked.groupby("draw"):
            weights = drawn.weights(block, draw)
            for group, ranks in some.groupby("group")["rank"]:
                ends = np.cumsum(weights * times[:, group])
                found += [(draw, group, v) for v in values[np.searchsorted(ends, ranks, side="right")]]
        return pd.DataFrame(found, columns=["draw", "group", "value"])

    picked = (blocks.select("block", "number", value, *rows).groupBy("block").cogroup(asked.groupBy("block"))
              .applyInPandas(find, "draw int, group int, value double"))
    return picked.groupBy("draw").agg(*[F.avg(F.when(F.col("group") == i, F.col("value"))).alias(c) for i, c in enumerate(rows)])
