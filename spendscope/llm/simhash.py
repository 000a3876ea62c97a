"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Two fingerprints within a distance meet at some value halfway between them. So each
fingerprint emits every variant within half the distance, variants are shuffled, and
fingerprints that share one are joined.

Balls of 64-bit fingerprints are large (2,081 variants within two bits), so they are only
drawn where needed. Of three blocks of bits, some two together hold at most two thirds of
the differing bits. Each fingerprint first emits the small balls of its three pairs of
blocks, and the few fingerprints that collide are verified bit by bit. Where many collide
on one variant, checking every pair would grow with the square of the group: those
fingerprints emit their full balls instead, in which any two that share a variant are
within the distance, so linking each to the variant's smallest member is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.components import components
from spendscope.llm.word_arrays import IS_SPACE
from spendscope.session import materialize

SEED = 42
CROWD = 32
BLOCKS = ((0, 21), (21, 42), (42, 64))
_LOWER = bytes(32 if IS_SPACE[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_fingerprint(text: str | None, width: int = 4, run: int = 1 << 16) -> int:
    """64-bit SimHash of a whole text's shingles of ``width`` words, as an unsigned integer.

    A-Z are lower-cased and words joined by single spaces. A text of fewer words counts as
    one shingle; one without words, or null, gives zero. Bits set in over half of the
    shingles' hashes are set. Memory stays bounded by hashing ``run`` shingles at a time.
    """
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    count = max(1, len(starts) - width + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    last = min(width, len(starts)) - 1
    for at in range(0, count, run):
        to = min(count, at + run)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:to].tolist(), ends[at + last:to + last].tolist())], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(text.as_py(), width) for text in batch.column("text")]
            yield pa.record_batch({"id": batch.column("id"),
                                   "print": pa.array(np.array(prints, np.uint64).view(np.int64))})
    return run


def _flips(bits, radius: int) -> np.ndarray:
    """Masks that flip at most ``radius`` of the given bit positions."""
    masks = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]
    return np.array(masks, dtype=np.uint64)


def _variants(balls: list[tuple[int, int, np.ndarray]]):
    """Emit (print, variant) for each ball: its kept bits, a tag in the other bits, and the flips."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for kept, tag, flips in balls:
                step = max(1, (1 << 18) // len(flips))
                for at in range(0, len(prints), step):
                    some = prints[at:at + step]
                    variants = ((some & np.uint64(kept) | np.uint64(tag))[:, None] ^ flips).ravel()
                    yield pa.record_batch({
                        "print": pa.array(np.repeat(some, len(flips)).view(np.int64)),
                        "variant": pa.array(variants.view(np.int64))})
    return run


VARIANT_ROWS = "print long, variant long"


def close_prints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``distance`` bits, directly or by others.

    ``prints`` has distinct longs in column ``print``. Every edge joins two fingerprints
    within the distance, and every such pair is connected by edges.
    """
    if distance % 2:
        raise ValueError("the distance must be even, so that half of it is a whole number of bits")
    # Two of three blocks hold at most 2/3 of the differing bits between them.
    pair_radius = distance * 2 // 3
    small = []
    for left_out in BLOCKS:
        bits = [b for b in range(64) if not left_out[0] <= b < left_out[1]]
        small.append((sum(1 << b for b in bits), 1 << left_out[0], _flips(bits, (pair_radius + 1) // 2)))
    emitted = prints.select("print").mapInArrow(_variants(small), VARIANT_ROWS)
    on_variant = F.count("*").over(Window.partitionBy("variant"))
    shared = materialize(emitted.withColumn("n", on_variant).filter("n > 1"), "shared-variants")
    few = shared.filter(F.col("n") <= CROWD).select("variant", "print")
    among = (few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), "variant")
             .filter("a < b").select("a", "b"))
    checked = among.distinct().filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    crowded = shared.filter(F.col("n") > CROWD).select("print").distinct()
    full = [((1 << 64) - 1, 0, _flips(range(64), (distance + 1) // 2))]
    halfway = crowded.repartition("print").mapInArrow(_variants(full), VARIANT_ROWS)
    centres = materialize(halfway.groupBy("variant").agg(
        F.min("print").alias("a"), F.max("print").alias("most"), F.count("*").alias("n")).filter("n > 1"), "centres")
    # Of three or more on one variant, each is linked to the smallest.
    stars = (halfway.join(centres.filter("n > 2").select("variant", "a"), "variant")
             .select("a", F.col("print").alias("b")).filter("a <> b"))
    direct = centres.select("a", F.col("most").alias("b"))
    met_halfway = direct.union(stars).distinct()
    return checked.union(met_halfway)


def near_groups(docs: DataFrame, width: int = 4, distance: int = 4, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per input row: id, 16-digit fingerprint and component_id.

    Rows whose fingerprints differ in at most ``distance`` bits (an even number) are linked;
    ``component_id`` is the smallest id that links lead to. Null, empty and wordless texts
    have fingerprint zero and are linked like any other. An empty input gives no rows.
    """
    rows = materialize(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                       .mapInArrow(_fingerprints(width), "id long, print long"), "prints")
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-prints")
    found = components(close_prints(prints, distance))
    named = prints.join(found, prints["print"] == found["vertex"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = materialize(named.join(smallest, "component").select("print", "component_id"), "groups")
    return rows.join(groups, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_copies(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
