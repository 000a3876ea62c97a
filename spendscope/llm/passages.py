"""Repeated passages across texts by collinear chaining of shared k-mer seeds.

Seeds are runs of words picked by winnowing, so two texts that share a long enough run share
a seed. Each seed is matched with its first holder in the corpus, never with all of them: in a
batch of texts later holders link to the batch's first, and only that one is shuffled to
meet the first of other batches. A text's matches with one source are chained in order, with a
cost for gaps, through a Fenwick tree. The words around the chains, even of a single match, are then aligned; what
matches makes up the passages, and stretches that follow on each other are joined even when
their sources differ. Each pair of texts is one row with all its chains, and the stretches that chains
share are compared once, so a line repeated many times inside a text adds little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.word_arrays import mix, row_slices, text_buffers, word_bounds, word_hashes
from spendscope.session import materialize

SEED_WORDS = 8
WINDOW = 16
GAP_COST = 0.15
#: Words compared on either side of a chain. A passage may have one seed with a source, at either end.
REACH = 64
SEEDS_AT_ONCE = 1_000_000
ROWS_PER_GROUP = 5000
#: Stretches asked of one text in one row; a source that more texts repeat is cut in several rows.
ASKS_PER_ROW = 1000


def pick_seeds(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text index, word index in the text) of the seeds of many texts.

    Any run of ``WINDOW + SEED_WORDS - 1`` words holds a seed that depends on these words alone.
    In a run of one repeated word only some of the equal seeds are kept.
    """
    count = len(words) - SEED_WORDS + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        grams = grams * np.uint64(0x100000001B3) + words[i:count + i]
    grams = mix(grams)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(count) - bounds[text[:count]]
    usable = text[:count] == text[SEED_WORDS - 1:]
    usable[1:] &= (grams[1:] != grams[:-1]) | (place[1:] % WINDOW == 0)
    low = np.uint64((1 << int(count).bit_length()) - 1)
    least = np.where(usable, (mix(grams) & ~low) | np.arange(count, dtype=np.uint64), ~np.uint64(0))
    least = np.append(least, np.full(max(0, WINDOW - count), ~np.uint64(0)))
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    least = least[least != ~np.uint64(0)]
    chosen = np.unique(least & low).astype(np.int64)
    return grams[chosen].view(np.int64), text[chosen], place[chosen]


def _link(keys, ids, places) -> pa.RecordBatch:
    """Match seeds with their first holder among these rows; leave the first holder's open."""
    order = np.lexsort((places, ids, keys))
    keys, ids, places = keys[order], ids[order], places[order]
    new = np.append(True, keys[1:] != keys[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    linked = ids != ids[first]
    # A linked row needs no partner any more, so its key only spreads it.
    own = mix((keys ^ ids * 31 ^ places).view(np.uint64)).view(np.int64)
    return pa.record_batch({
        "key": pa.array(np.where(linked, own, keys)), "doc": pa.array(ids), "at": pa.array(places.astype(np.int32)),
        "source": pa.array(ids[first], mask=~linked),
        "source_at": pa.array(places[first].astype(np.int32), mask=~linked)})


def _seeds(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for part in row_slices(batch, "text"):
                words, bounds = word_hashes(*text_buffers(part.column("text")))
                keys, texts, places = pick_seeds(words, bounds)
                long = np.diff(bounds)[texts] >= least_words
                held.append((keys[long], part.column("id").to_numpy()[texts[long]], places[long]))
                total += int(long.sum())
                if total >= SEEDS_AT_ONCE:
                    yield _link(*map(np.concatenate, zip(*held)))
                    held, total = [], 0
        if total:
            yield _link(*map(np.concatenate, zip(*held)))
    return run


def chain(at: np.ndarray, source_at: np.ndarray) -> list[np.ndarray]:
    """Split one pair's matches into chains that ascend in both texts.

    A chain scores ``SEED_WORDS`` a match less ``GAP_COST`` a word skipped in either text. With
    matches sorted by place, the best predecessor is the highest prefix maximum over the
    places in the source, which a Fenwick tree keeps. Every match ends in one chain.
    """
    order = np.lexsort((-source_at, at))
    ranks = (np.unique(source_at, return_inverse=True)[1] + 1).tolist()
    size = max(ranks)
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)
    scores, before = [0.0] * len(at), [-1] * len(at)
    reach = (GAP_COST * (at + source_at)).tolist()
    for i in order.tolist():
        best, node = (float("-inf"), -1), ranks[i] - 1
        while node > 0:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        gain = best[0] - reach[i]
        scores[i] = SEED_WORDS + max(gain, 0.0)
        if gain > 0:
            before[i] = best[1]
        entry, node = (scores[i] + reach[i], i), ranks[i]
        while node <= size:
            if entry > tree[node]:
                tree[node] = entry
            node += node & -node
    chains, used = [], [False] * len(at)
    for i in sorted(range(len(at)), key=lambda i: -scores[i]):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(i)
            i = before[i]
        if path:
            chains.append(np.array(path[::-1]))
    return chains


def _around(paths: list[np.ndarray]) -> list[int]:
    """Starts and ends, in turn, of the words within ``REACH`` of the chains; stretches that meet are one."""
    spans = []
    for start, stop in sorted((max(0, int(path.min()) - REACH), int(path.max()) + SEED_WORDS + REACH) for path in paths):
        if spans and start <= spans[-1]:
            spans[-1] = max(spans[-1], stop)
        else:
            spans += [start, stop]
    return spans


def _chains(frame: pd.DataFrame) -> pd.DataFrame:
    """One row per pair of texts: its matches in order, and the stretches around its chains in both texts."""
    frame = frame.sort_values(["doc", "source", "at", "source_at"])
    doc, source, at, source_at = (frame[c].to_numpy() for c in ("doc", "source", "at", "source_at"))
    cuts = np.flatnonzero((doc[1:] != doc[:-1]) | (source[1:] != source[:-1])) + 1
    rows = []
    for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(frame)]):
        paths = chain(at[lo:hi], source_at[lo:hi])
        rows.append((doc[lo], source[lo], at[lo:hi], source_at[lo:hi],
                     *(_around([places[lo:hi][path] for path in paths]) for places in (at, source_at))))
    return pd.DataFrame(rows, columns=["doc", "source", "at", "source_at", "own_spans", "source_spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the asked stretches of word hashes out of whole texts."""
    for batch in batches:
        for i in range(batch.num_rows):
            words, _ = word_hashes(*text_buffers(batch.column("text").slice(i, 1)))
            words = words.astype(np.uint32)
            asked = batch.column("asked")[i].values
            found = [b"".join(words[a:b].tobytes() for a, b in zip(spans[::2], spans[1::2]))
                     for spans in asked.field("spans").to_pylist()]
            yield pa.record_batch({"doc": asked.field("doc"), "source": asked.field("source"), "side": asked.field("side"),
                                   "words": pa.array(found, pa.binary())})


def align(words: np.ndarray, places: np.ndarray, others: np.ndarray, spans: np.ndarray, at: np.ndarray,
          other_at: np.ndarray) -> np.ndarray:
    """Which words match along the diagonals of the two matches before and after each.

    ``others`` holds the other text's words between the starts and ends in ``spans``, one stretch after the other.
    """
    starts, lengths = spans[::2], spans[1::2] - spans[::2]
    shifts = np.cumsum(lengths) - lengths - starts
    after = np.searchsorted(at, places)
    matched = np.zeros(len(words), dtype=bool)
    for step in (-2, -1, 0, 1):
        other = places + (other_at - at)[np.clip(after + step, 0, len(at) - 1)]
        stretch = np.searchsorted(starts, other, side="right") - 1
        index = other + shifts[stretch]
        inside = (stretch >= 0) & (other < spans[1::2][stretch]) & (index < len(others))
        matched[inside] |= words[inside] == others[index[inside]]
    return matched


def _longest_parts(hits: np.ndarray, least_share: float) -> list[np.ndarray]:
    """Cut matching places into the longest parts of which ``least_share`` of the words match."""
    parts, left = [], [hits]
    while left:
        hits = left.pop()
        if len(hits) < SEED_WORDS:
            continue
        # A part from hit i to hit j has enough matches if surplus j after it is no less than surplus i before it.
        count = np.arange(len(hits))
        before = count - least_share * hits
        after = np.maximum.accumulate((count + 1 - least_share * (hits + 1))[::-1])
        last = len(hits) - 1 - np.searchsorted(after, before - 1e-6)
        i = int(np.argmax(hits[last] - hits))
        j = int(last[i]) + 1
        if j - i >= SEED_WORDS:
            parts.append(hits[i:j])
        left += [hits[:i], hits[j:]]
    return parts


def stretches(matched: np.ndarray, gap: int = SEED_WORDS, least_share: float = 0.8) -> list[tuple[int, int, int]]:
    """(start, stop, matched words) of stretches whose unmatched gaps stay within ``gap`` words.

    Where too few words of a stretch match, as when words around a passage match by chance, its
    longest parts with enough matches are taken.
    """
    hits = np.flatnonzero(matched)
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > gap + 1) + 1)
    return sorted((int(part[0]), int(part[-1]) + 1, len(part)) for run in runs for part in _longest_parts(run, least_share))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "start", "stop", "source", "source_start", "matched"]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            at, source_at = np.array(row["at"]), np.array(row["source_at"])
            words, spans = np.frombuffer(row["own"], np.uint32), row["own_spans"]
            # Only the last stretch can end early, with the text.
            places = np.concatenate([np.arange(a, b) for a, b in zip(spans[::2], spans[1::2])])[:len(words)]
            matched = align(words, places, np.frombuffer(row["other"], np.uint32), np.array(row["source_spans"]), at, source_at)
            for start, stop in zip(spans[::2], spans[1::2]):
                for a, b, n in stretches(matched[slice(*np.searchsorted(places, (start, stop)))]):
                    near = min(int(np.searchsorted(at, a + start)), len(at) - 1)
                    rows.append((row["doc"], a + start, b + start, row["source"],
                                 max(0, a + start + int(source_at[near] - at[near])), n))
        columns = list(zip(*rows)) or [()] * 6
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32()))], names=names)


def repeated_passages(docs: DataFrame, least_words: int = 50, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Passages of at least ``least_words`` words that repeat, nearly or exactly, an earlier row's text.

    One row per passage: doc_id, start_word, stop_word (exclusive), source_id, source_start_word,
    and matched_words. ``source_id`` is always smaller than ``doc_id``, so of a repeated
    passage the copy with the smallest id is never reported. Ids are longs; rows without one have no
    passages and are no source. Null, empty and short texts have no passages, and repeats inside one text don't count.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    seeds = texts.filter("text is not null").mapInArrow(
        _seeds(least_words), "key long, doc long, at int, source long, source_at int")
    first = Window.partitionBy("key").orderBy("doc", "at")
    matches = materialize(
        seeds.withColumns({"first": F.first("doc").over(first), "first_at": F.first("at").over(first)})
        .select("doc", "at", F.coalesce("source", "first").alias("source"),
                F.when(F.col("source").isNull(), F.col("first_at")).otherwise(F.col("source_at")).alias("source_at"))
        .filter("source <> doc"), "seed-matches")
    groups = max(1, matches.count() // ROWS_PER_GROUP)
    pairs = materialize(
        matches.groupBy(F.pmod(F.xxhash64("doc"), F.lit(groups))).applyInPandas(
            _chains, "doc long, source long, at array<int>, source_at array<int>, own_spans array<int>, source_spans array<int>"),
        "pairs")
    # A source that many texts repeat is asked for many stretches; such a list is split.
    crowded = pairs.groupBy("source").agg(F.count("*").alias("n")).filter(F.col("n") > ASKS_PER_ROW).select(
        "source", F.ceil(F.col("n") / ASKS_PER_ROW).alias("parts"))
    part = F.pmod(F.xxhash64("doc"), F.coalesce("parts", F.lit(1)))
    ask = lambda side, spans: F.struct("doc", "source", F.lit(side).alias("side"), F.col(spans).alias("spans")).alias("ask")
    asks = materialize(
        pairs.select(F.col("doc").alias("id"), F.lit(0).cast("long").alias("part"), ask(0, "own_spans")).union(
            pairs.join(crowded, "source", "left").select(F.col("source").alias("id"), part, ask(1, "source_spans")))
        .groupBy("id", "part").agg(F.collect_list("ask").alias("asked")), "asked")
    cut = texts.join(asks, "id").select("text", "asked").mapInArrow(_cut, "doc long, source long, side int, words binary")
    side = lambda number, name: F.max(F.when(F.col("side") == number, F.col("words"))).alias(name)
    aligned = (cut.groupBy("doc", "source").agg(side(0, "own"), side(1, "other")).join(pairs, ["doc", "source"])
               .mapInArrow(_align, "doc long, start int, stop int, source long, source_start int, matched int"))
    in_text = Window.partitionBy("doc").orderBy("start", "stop", "source", "source_start")
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    joined = (aligned.withColumn("new", (F.col("start") > F.coalesce(reached + SEED_WORDS, F.lit(-1))).cast("int"))
              .withColumn("passage", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0))))
    longest = F.struct(F.col("stop") - F.col("start"), -F.col("source"), -F.col("source_start"))
    return (joined.groupBy("doc", "passage")
            .agg(F.min("start").alias("start_word"), F.max("stop").alias("stop_word"),
                 F.max_by(F.struct("source", "source_start", "matched"), longest).alias("best"))
            .filter(F.col("stop_word") - F.col("start_word") >= least_words)
            .select(F.col("doc").alias(id_column), "start_word", "stop_word",
                    F.col("best.source").alias("source_id"), F.col("best.source_start").alias("source_start_word"),
                    F.col("best.matched").alias("matched_words")))


def _without(text: str, spans: list[dict]) -> str:
    data, offsets = text_buffers(pa.array([text]))
    starts, ends = word_bounds(data, offsets)
    keep = np.ones(len(data), dtype=bool)
    for span in spans:
        keep[starts[span["start_word"]]:ends[span["stop_word"] - 1]] = False
    return data[keep].tobytes().decode("utf-8").strip()


def drop_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Take the passages' words out of the texts; rows of which nothing is left go.

    Rows without passages, null texts among them, stay as they are, and so do all other columns.
    """
    spans = materialize(passages.groupBy(F.col(id_column).alias("cut_id")).agg(
        F.collect_list(F.struct("start_word", "stop_word")).alias("cut_spans")), "spans")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("cut_spans").to_pylist()
            texts = [text.as_py() if spans is None else _without(text.as_py(), spans)
                     for text, spans in zip(batch.column(text_column), found)]
            stays = [spans is None or text != "" for text, spans in zip(texts, found)]
            left = pa.record_batch([pa.array(texts, pa.string()) if name == text_column else batch.column(name)
                                    for name in names], names=names)
            yield left.filter(pa.array(stays, pa.bool_()))

    return docs.join(spans, F.col(id_column) == F.col("cut_id"), "left").select(*names, "cut_spans").mapInArrow(
        cut, docs.schema)


def find_passages(spark, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that documents repeat from earlier documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
