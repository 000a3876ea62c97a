"""Mixing sources to target weights by capped water-filling.

Every source has a weight and may be repeated at most a given number of times. Shares
start in proportion to the weights; a source whose share exceeds its cap is clamped, and
its excess is dealt to the others by weight until no share exceeds a cap. Documents are
then repeated: each as often as its source's whole epochs, and a seeded choice of them
once more for the fraction that remains.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.shards import WORD
from spendscope.session import materialize

ROWS_PER_STEP = 5000


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, weight, source_size).

    All weights must be above zero. The targets sum to the sources' total size, which the
    caps always allow when ``max_epochs`` is at least 1.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        clamped = F.col("weight") * F.lit(level) >= cap
        capped, weight = sources.agg(
            F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0))).first()
        raised = (total - capped) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap).cast("double"))
        level = raised


def _fill(frame: pd.DataFrame) -> pd.DataFrame:
    """Choose rows in seeded order while they fit into the words still missing."""
    frame = frame.sort_values(["draw", "size", "row"], kind="stable")
    left, extra = float(frame["room"].iloc[0]), []
    for size in frame["size"]:
        taken = size <= left
        left -= size if taken else 0
        extra.append(int(taken))
    return frame.assign(extra=extra)[["row", "extra"]]


def _step(id_column: str, seed: int, steps: int) -> Column:
    """A row's place in the seeded draw, cut into equal steps."""
    return F.floor((F.xxhash64(F.lit(seed), F.col(id_column)) / F.lit(2.0 ** 64) + 0.5) * steps).cast("long")


class Mix:
    """How often to repeat each row so that sources reach their targets.

    ``weight`` is a column over (source, ``position``), the source's place by code point from 0,
    null last. A source's whole epochs go to all its rows. For the fraction that remains, rows
    are drawn once more in a seeded order, which is cut into steps: whole steps are taken while
    they fit, then single rows of one more step. The plan is a row per source and the few rows
    drawn singly, so texts are repeated where they lie. It depends on ids, word counts and the
    seed alone, and a rerun gives the same mix.
    """

    def __init__(self, docs: DataFrame, weight: Column, max_epochs: float = 3.0, seed: int = 17,
                 id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"):
        self.id_column, self.source_column, self.seed = id_column, source_column, seed
        self.rows = materialize(docs.select(
            F.col(id_column), F.col(source_column),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("mix_words")), "mix-rows")
        self.steps = max(1, self.rows.count() // ROWS_PER_STEP)
        rows = self.rows.select(
            F.col(id_column).alias("row"), F.col(source_column).alias("source"), F.col("mix_words").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"), _step(id_column, seed, self.steps).alias("step"))
        by_step = materialize(rows.groupBy("source", "step").agg(F.sum("size").alias("words")), "mix-steps")
        order = Window.orderBy(F.col("source").asc_nulls_last())
        sources = (by_step.groupBy("source").agg(F.sum("words").alias("source_size"))
                   .withColumn("position", F.row_number().over(order) - 1))
        sources = materialize(sources.withColumn("weight", weight.cast("double")), "mix-sources")
        targets = water_fill(sources, max_epochs).select(
            F.col("source").alias("mix_source"), F.col("source_size").alias("mix_size"),
            F.col("target").alias("mix_target"),
            F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int").alias("mix_whole"))
        so_far = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        filled = materialize(
            by_step.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
            .join(targets, F.col("source").eqNullSafe(F.col("mix_source")))
            .withColumn("room", F.col("mix_target") - F.col("mix_whole") * F.col("mix_size") - F.col("before")), "mix-filled")
        fits = (F.col("room") > 0) & (F.col("room") >= F.col("words"))
        self.sources = materialize(
            filled.groupBy("mix_source", "mix_size", "mix_target", "mix_whole")
            .agg(F.coalesce(F.max(F.when(fits, F.col("step"))), F.lit(-1)).alias("mix_last")), "mix-plan")
        last = filled.filter((F.col("room") > 0) & ~fits).select("mix_source", F.col("step").alias("mix_step"), "room")
        self.drawn = materialize(
            rows.join(last, F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("step") == F.col("mix_step")))
            .groupBy("source", "step").applyInPandas(_fill, f"row {dict(rows.dtypes)['row']}, extra int")
            .filter("extra = 1").select(F.col("row").alias("mix_row")).distinct(), "mix-drawn")

    def add_copies(self, rows: DataFrame) -> DataFrame:
        """Add mix_copies, and the source's mix_size and mix_target, to rows with the ids and sources."""
        again = (_step(self.id_column, self.seed, self.steps) <= F.col("mix_last")) | F.col("mix_row").isNotNull()
        return (rows.join(self.sources, F.col(self.source_column).eqNullSafe(F.col("mix_source")))
                .join(self.drawn, F.col(self.id_column) == F.col("mix_row"), "left")
                .withColumn("mix_copies", F.col("mix_whole") + again.cast("int")))

    def report(self) -> DataFrame:
        """One row per input row: id, source, size in words, source_size, target and copies."""
        return self.add_copies(self.rows).select(
            self.id_column, self.source_column, F.col("mix_words").alias("size"),
            F.col("mix_size").alias("source_size"), F.col("mix_target").alias("target"),
            F.col("mix_copies").alias("copies"))

    def repeat(self, docs: DataFrame) -> DataFrame:
        """The mix itself: ``docs`` with every row as often as planned, none for 0 copies."""
        repeats = F.sequence(F.lit(1), F.col("mix_copies"))
        return (self.add_copies(docs).filter("mix_copies > 0").withColumn("mix_copy", F.explode(repeats))
                .select(docs.columns))


def cycling_weights(weights=(5, 2, 1)) -> Column:
    """Weights dealt in turn to the sources in their order."""
    return F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))


def mix_documents(spark, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = Mix(docs, cycling_weights()).report()
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")
