"""Sharding by vector bin packing: bytes, words and rows are balanced together.

Rows with equal text form a group, and a group goes to one shard. Groups are gathered
by hash into a fixed number of bundles, each with its three sizes. Bundles are packed
from the largest down: each goes to the shard where the dot product of its sizes with
the shard's residual capacity is highest. The packing sees one row per bundle, whatever
the size of the corpus.

A group that would alone take a large part of a shard cannot stay whole without
unbalancing the shards; its rows are spread over the bundles by their id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spendscope.session import materialize

BUNDLES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def pack_vectors(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Bin of every row of ``sizes`` (items by dimensions), all bins having equal capacity.

    Items go in order of their largest share of any dimension. When every bin's residual
    points away from an item (only possible near the end), the highest product is still
    the least overfull choice.
    """
    totals = np.maximum(sizes.sum(axis=0), 1)
    shares = sizes / totals
    residual = np.full((shards, sizes.shape[1]), 1.0 / shards)
    bins = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        bins[i] = int(np.argmax(residual @ shares[i]))
        residual[bins[i]] -= shares[i]
    return bins


def assign_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id",
                  text_column: str = "text", whole_share: float = 0.125) -> DataFrame:
    """One row per input row: id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus one. ``slot`` numbers a shard's rows from 0
    without gaps. Groups above ``whole_share`` of a shard's fair part of any dimension are
    spread. Null and empty texts have size 1 and form groups of their own. The result is
    the same on every run. An empty input gives no rows.
    """
    text = F.col(text_column)
    rows = materialize(docs.select(
        F.col(id_column).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text, text.isNull()).alias("text_key"),
    ), "shard-rows")
    total = rows.agg(F.sum("size"), F.sum("words"), F.count("*")).first()
    limits = [max(1.0, whole_share * (part or 0) / shards) for part in total]
    # At most 3 * shards / whole_share groups can pass a limit, which bounds the broadcast.
    heavy = (rows.groupBy("text_key").agg(F.sum("size").alias("b"), F.sum("words").alias("w"),
                                          F.count("*").alias("n"))
             .filter((F.col("n") > 1) & ((F.col("b") > limits[0]) | (F.col("w") > limits[1])
                                         | (F.col("n") > limits[2])))
             .select("text_key", F.lit(True).alias("heavy")))
    spread: Column = F.when(F.col("heavy"), F.xxhash64("text_key", "id")).otherwise(F.col("text_key"))
    bundled = (rows.join(F.broadcast(heavy), "text_key", "left")
               .withColumn("bundle", F.pmod(F.xxhash64(spread), F.lit(BUNDLES)).cast("int")))
    sizes = (bundled.groupBy("bundle")
             .agg(F.sum("size").cast("double"), F.sum("words").cast("double"), F.count("*").cast("double"))
             .orderBy("bundle").collect())
    packed = np.zeros(BUNDLES, dtype=np.int64)
    if sizes:
        packed[[r[0] for r in sizes]] = pack_vectors(np.array([r[1:] for r in sizes]), shards)
    starts, filled = [0] * BUNDLES, [0] * shards
    for bundle, _, _, count in sizes:
        starts[bundle] = filled[packed[bundle]]
        filled[packed[bundle]] += int(count)
    places = docs.sparkSession.createDataFrame(
        [(b, int(packed[b]), starts[b]) for b in range(BUNDLES)], "bundle int, shard int, start long")
    in_bundle = Window.partitionBy("bundle").orderBy("id", "text_key")
    return (bundled.join(F.broadcast(places), "bundle")
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("start") + F.row_number().over(in_bundle) - 1).cast("long").alias("slot")))


def shard_documents(spark, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, words and rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
