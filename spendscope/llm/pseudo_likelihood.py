"""Language-model scores by masked pseudo-likelihood.

Every word is predicted from the two words on either side of it, in steps. A small window
network gives the probability of the word's class: the commonest words have a class each, and the
rest share one with words of the same ending, as endings tell much about where a word can stand.
Then a softmax over groups of the class's words, and one over the words of the group, give the word's
own probability. They read the network's hidden values, so the context decides here too, and every
distinct word has its own weights: its count, and how the hidden values around it differ from those
around the rest of its group. The sum of the logarithms scores a text.

Tasks hold the weights of frequent words. The rarer words of a class stand there as one, and are
dealt by hash to shelves, whose number grows with the vocabulary. All occurrences of a shelf's words
meet in one group, which fits the words' weights and picks among them.

Training covers every text once, in rounds. Texts are dealt into blocks by hash, each block trains a
copy of the network, and the copies are averaged by the words they have seen. Blocks and their
order depend on the rows alone, so scores don't depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.word_arrays import mix, row_slices, text_buffers, word_bounds, word_hashes
from spendscope.session import materialize

COMMON, SHARED = 47, 32
CLASSES = COMMON + SHARED
WINDOW = (-2, -1, 1, 2)
HIDDEN = 16
BATCH = 4096
#: Words that train one copy of the network, and that are prepared at a time.
BLOCK_WORDS, BUNDLE_WORDS = 1 << 20, 1 << 17
#: Words whose weights every task holds; the occurrences of rarer ones are shuffled.
FREQUENT = 1 << 15
#: Distinct rarer words, and their occurrences, that share a shelf on average, at most.
SHELF_WORDS, SHELF_SIZE = 256, 1 << 17
#: Occurrences in the average context that temper a word's own, so that rare words keep near their class.
STEADY = 20


def find_words(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every word in the sorted array ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), dtype=bool)
    places = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return places, known[places] == words


def word_classes(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Class of every word: its place among the common words, or one that it shares by its ending."""
    places, found = find_words(words, common)
    return np.where(found, places, (words & (SHARED - 1)) + COMMON)


def windows(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Classes at the window's places around every word; beyond the text it is the class CLASSES."""
    reach = max(WINDOW)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    padded = np.full(len(classes) + 2 * reach * (len(bounds) - 1), CLASSES)
    places = np.arange(len(classes)) + reach * (2 * text + 1)
    padded[places] = classes
    return np.stack([padded[places + step] for step in WINDOW])


class WindowNetwork:
    """Embeddings of the words around, summed and squashed, then a softmax over classes."""

    SHAPES = ((len(WINDOW), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))

    def __init__(self, weights: np.ndarray | None = None, seed: int = 3):
        if weights is None:
            draw = np.random.default_rng(seed)
            weights = np.concatenate([draw.normal(0, 0.3 if len(s) > 1 else 0, s).ravel() for s in self.SHAPES])
        ends = np.cumsum([int(np.prod(s)) for s in self.SHAPES])
        self.flat = weights.astype(np.float32)
        self.parts = [part.reshape(s) for part, s in zip(np.split(self.flat, ends[:-1]), self.SHAPES)]

    def read(self, around: np.ndarray) -> np.ndarray:
        """Hidden values, which sum up the words around."""
        inside, bias, _, _ = self.parts
        return np.tanh(sum(table.take(row, axis=0) for table, row in zip(inside, around)) + bias)

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values, and class probabilities with a row for every class, which are faster to sum."""
        _, _, outside, base = self.parts
        hidden = self.read(around)
        chances = outside.T @ hidden.T
        chances += base[:, None]
        chances -= chances.max(axis=0)
        np.exp(chances, out=chances)
        chances /= chances.sum(axis=0)
        return hidden, chances

    def predict(self, around: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values, and the log-probability of every word's class."""
        hidden, found = np.zeros((len(classes), HIDDEN), np.float32), np.zeros(len(classes))
        for i in range(0, len(classes), BATCH):
            own = classes[i:i + BATCH]
            hidden[i:i + BATCH], chances = self._forward(around[:, i:i + BATCH])
            found[i:i + BATCH] = chances[own, np.arange(len(own))]
        return hidden, np.log(np.maximum(found, np.finfo(np.float32).tiny))

    def train(self, around: np.ndarray, classes: np.ndarray, memory: np.ndarray, rate: float) -> None:
        """One pass of AdaGrad; ``memory`` keeps the squared slopes between calls."""
        for i in range(0, len(classes), BATCH):
            near, own = around[:, i:i + BATCH], classes[i:i + BATCH]
            hidden, error = self._forward(near)
            error[own, np.arange(len(own))] -= 1
            error /= len(own)
            back = (error.T @ self.parts[2].T) * (1 - hidden ** 2)
            inside = [hidden_sums(back, row, CLASSES + 1).ravel() for row in near]
            slope = np.concatenate([*inside, back.sum(axis=0), (error @ hidden).T.ravel(), error.sum(axis=1)])
            memory += slope ** 2
            self.flat -= rate * slope / (np.sqrt(memory) + 1e-6)


def hidden_sums(hidden: np.ndarray, words: np.ndarray, n_words: int) -> np.ndarray:
    """Sum of the rows of ``hidden`` that belong to each of ``n_words`` numbered words."""
    return np.stack([np.bincount(words, column, n_words) for column in hidden.T], axis=1)


def word_weights(sums: np.ndarray, counts: np.ndarray, precision: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes and base of a softmax over words, from their counts and the hidden values around them.

    Hidden values are taken to spread around each word's mean alike; ``precision`` is the inverse of
    their covariance.
    """
    centre = sums.sum(axis=0) / counts.sum()
    shifts = (sums - counts[:, None] * centre) / (counts[:, None] + STEADY)
    slopes = shifts @ precision
    base = np.log(counts) - slopes @ centre - (slopes * shifts).sum(axis=1) / 2
    return slopes.T.astype(np.float32), base.astype(np.float32)


def choice_logs(hidden: np.ndarray, own: np.ndarray, slopes: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Log-probability of every word among those that the weights are for."""
    found, step = np.zeros(len(own)), max(1, (1 << 17) // len(base))
    for i in range(0, len(own), step):
        scores = slopes.T @ hidden[i:i + step].T
        scores += base[:, None]
        scores -= scores.max(axis=0)
        picked = scores[own[i:i + step], np.arange(scores.shape[1])]
        found[i:i + step] = picked - np.log(np.exp(scores, out=scores).sum(axis=0))
    return found


def set_logs(hidden: np.ndarray, sets: np.ndarray, slots: np.ndarray, weights: list) -> np.ndarray:
    """Log-probability of every word's slot in its numbered set; a set without weights has one slot."""
    found, order = np.zeros(len(sets)), np.argsort(sets.astype(np.uint16), kind="stable")
    edges = np.searchsorted(sets[order], np.arange(len(weights) + 1))
    for own_weights, start, stop in zip(weights, edges, edges[1:]):
        if own_weights is not None and stop > start:
            own = order[start:stop]
            found[own] = choice_logs(hidden.take(own, axis=0), slots[own], *own_weights)
    return found


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word, whose lowest bits tell its last two bytes, and each text's first word."""
    data, offsets = text_buffers(part.column("text"))
    words, bounds = word_hashes(data, offsets)
    starts, ends = word_bounds(data, offsets)
    last = data[ends - 1].astype(np.uint64)
    ending = last << np.uint64(8) | np.where(ends - starts > 1, data[ends - 2], 0).astype(np.uint64)
    low = np.uint64(SHARED - 1)
    return (words & ~low | mix(ending) & low).view(np.int64), bounds


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) of every distinct word of all texts, words as 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                words, counts = np.unique(_words(part)[0], return_counts=True)
                yield pa.record_batch({"word": pa.array(words), "count": pa.array(counts.astype(np.int64))})

    return texts.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _bundles(texts: Iterable[bytes]) -> Iterator[list[np.ndarray]]:
    """Texts, as classes of their words, in lists of about ``BUNDLE_WORDS`` words."""
    some, size = [], 0
    for text in texts:
        some.append(np.frombuffer(text, np.uint8))
        size += len(text)
        if size >= BUNDLE_WORDS:
            yield some
            some, size = [], 0
    if size:
        yield some


def _train_blocks(start: np.ndarray, rate: float):
    """Train a copy of the network per block; rows come ordered by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches
                for row in zip(batch.column("block").to_pylist(), batch.column("classes").to_pylist()))
        for _, block in groupby(rows, itemgetter(0)):
            own, memory, seen = WindowNetwork(start.copy()), np.zeros(len(start), np.float32), 0
            for texts in _bundles(text for _, text in block):
                classes = np.concatenate(texts).astype(np.int64)
                own.train(windows(classes, np.cumsum([0, *map(len, texts)])), classes, memory, rate)
                seen += len(classes)
            total = np.append(own.flat.astype(float) * seen, seen)
            yield pa.record_batch({"place": pa.array(np.arange(len(total), dtype=np.int32)), "value": pa.array(total)})
    return run


def train_network(texts: DataFrame, common: np.ndarray, n_words: int, rounds: int = 2, rate: float = 0.1) -> WindowNetwork:
    """Train on all texts once, a ``rounds``-th of them in each round, averaging the blocks' copies."""
    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                words, bounds = _words(part)
                found = word_classes(words, common).astype(np.uint8)
                packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(found)])
                yield pa.record_batch([part.column("draw"), packed], names=["draw", "classes"])

    network = WindowNetwork()
    blocks = n_words // (rounds * BLOCK_WORDS) + 1
    drawn = texts.select("text", F.xxhash64("id", "text").alias("draw"))
    for turn in range(rounds):
        dealt = (drawn.filter(F.pmod("draw", F.lit(rounds)) == turn).mapInArrow(classes, "draw long, classes binary")
                 .withColumn("block", F.pmod(F.xxhash64("draw"), F.lit(blocks)))
                 .repartition("block").sortWithinPartitions("block", "draw"))
        sums = (dealt.mapInArrow(_train_blocks(network.flat, rate / (turn + 1)), "place int, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place"))
        total = sums.column("value").to_numpy()
        if len(total) and total[-1]:
            # Sums differ in their last digits by the order of adding.
            network = WindowNetwork(np.round(total[:-1] / total[-1], 6))
    return network


class WordChoice:
    """Picks a word within its class. Every frequent word has a place, and so have each class's rarer words together."""

    def __init__(self, frequent: np.ndarray, times: np.ndarray, common: np.ndarray, sizes: np.ndarray):
        """``times`` counts the sorted ``frequent`` words, ``sizes`` all words of each shared class but common ones."""
        self.frequent, self.common = frequent, common
        classes = word_classes(frequent, common)
        self.rare_sizes = sizes - np.bincount(classes, times, CLASSES)[COMMON:]
        self.counts = np.append(times, self.rare_sizes)
        self.classes = np.append(classes, np.arange(COMMON, CLASSES))

    def places(self, words: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every word's place, and whether it is a frequent word."""
        places, held = find_words(words, self.frequent)
        return np.where(held, places, len(self.frequent) + classes - COMMON), held

    def fit(self, texts: DataFrame, network: WindowNetwork) -> None:
        """Set the weights from the hidden values around every word of all texts."""
        n, columns = len(self.counts), [f"h{i}" for i in range(HIDDEN)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, products = np.zeros((n, HIDDEN)), np.zeros((HIDDEN, HIDDEN))
            for batch in batches:
                for part in row_slices(batch, "text"):
                    words, bounds = _words(part)
                    classes = word_classes(words, self.common)
                    shared = classes >= COMMON
                    hidden = network.read(windows(classes, bounds)[:, shared])
                    sums += hidden_sums(hidden, self.places(words[shared], classes[shared])[0], n)
                    products += hidden.T @ hidden
            total = np.concatenate([sums, products])
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch([pa.array(rows), *map(pa.array, total[rows].T)], names=["place", *columns])

        found = (texts.select("text").mapInArrow(run, "place long, " + ", ".join(f"{c} double" for c in columns))
                 .groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
        total = np.zeros((n + HIDDEN, HIDDEN))
        total[found.column("place").to_numpy()] = np.stack([found.column(c).to_numpy() for c in columns], axis=1)
        sums, products = total[:n], total[n:]
        used = (self.classes >= COMMON) & (self.counts > 0)
        within = products - (sums[used] / self.counts[used, None]).T @ sums[used]
        self.precision = np.linalg.inv(within / max(1, self.counts[used].sum()) + 0.01 * np.eye(HIDDEN))
        # Group 0 holds the common words, which are sure in their classes.
        self.groups, self.group_slots, self.slots = np.zeros((3, n), np.int64)
        self.class_weights, self.group_weights = [None] * CLASSES, [None]
        for number in range(COMMON, CLASSES):
            own = np.flatnonzero(used & (self.classes == number))
            parts = [own[i::int(np.ceil(len(own) ** 0.5))] for i in range(int(np.ceil(len(own) ** 0.5)))]
            for i, part in enumerate(parts):
                self.groups[part], self.group_slots[part] = len(self.group_weights), i
                self.slots[part] = np.arange(len(part))
                self.group_weights.append(word_weights(sums[part], self.counts[part], self.precision))
            if parts:
                self.class_weights[number] = word_weights(
                    np.stack([sums[part].sum(axis=0) for part in parts]),
                    np.array([self.counts[part].sum() for part in parts]), self.precision)

    def logs(self, hidden: np.ndarray, classes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of every word's place in its class: of its group there, and of the place in the group."""
        return (set_logs(hidden, classes, self.group_slots[places], self.class_weights)
                + set_logs(hidden, self.groups[places], self.slots[places], self.group_weights))


def _pick_rare(network: WindowNetwork, precision: np.ndarray, rare_sizes: np.ndarray):
    """Log-probability of every occurrence of a shelf's words among the rarer words of their class."""
    def run(shelf: pa.Table) -> pa.Table:
        words, own, counts = np.unique(shelf.column("word").to_numpy(), return_inverse=True, return_counts=True)
        near = np.ascontiguousarray(shelf.column("near").to_numpy()).view(np.uint8).reshape(-1, len(WINDOW))
        hidden = network.read(near.T)
        weights = word_weights(hidden_sums(hidden, own, len(words)), counts, precision)
        # Shelves are dealt by hash, so the context tells nothing about them.
        share = np.log(len(own) / rare_sizes[words[0] & (SHARED - 1)])
        return pa.table({"row": shelf.column("row"), "rest": pa.array(choice_logs(hidden, own, *weights) + share)})
    return run


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, log_likelihood, mean_log_likelihood) of every row, after training on all rows.

    Natural logarithms. Texts without words, and null, have 0 words, likelihood 0 and a null mean.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = materialize(word_counts(texts), "word-counts")
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow().to_pandas()
    common = np.sort(top["word"].to_numpy()[:COMMON])
    sizes, n_words, distinct = np.zeros(SHARED), 0, 0
    shared = F.col("word").bitwiseAND(F.lit(SHARED - 1)).cast("int")
    for row in counts.groupBy(shared.alias("class")).agg(F.sum("count").alias("size"), F.count("*").alias("n")).collect():
        sizes[row["class"]] = row["size"]
        n_words, distinct = n_words + row["size"], distinct + row["n"]
    sizes -= np.bincount(top["word"][:COMMON] & (SHARED - 1), top["count"][:COMMON], SHARED)
    top = top.sort_values("word")
    choice = WordChoice(top["word"].to_numpy(), top["count"].to_numpy(), common, sizes)
    network = train_network(texts, common, n_words)
    choice.fit(texts, network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                words, bounds = _words(part)
                classes = word_classes(words, common)
                around = windows(classes, bounds)
                hidden, found = network.predict(around, classes)
                places, held = choice.places(words, classes)
                found += choice.logs(hidden, classes, places)
                sums = np.append(0, np.cumsum(found))
                rare = np.append(0, np.cumsum(~held))[bounds]
                near = np.ascontiguousarray(around[:, ~held].T.astype(np.uint8)).view(np.int32).ravel()
                yield pa.record_batch({
                    "id": part.column("id"), "n_words": pa.array(np.diff(bounds)),
                    "part": pa.array(sums[bounds[1:]] - sums[bounds[:-1]]),
                    "rare": pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.StructArray.from_arrays(
                        [pa.array(words[~held]), pa.array(near)], names=["word", "near"]))})

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    # Rows are numbered in the written copy, as ids may be null or repeat.
    scored = materialize(
        texts.mapInArrow(score, f"id {kind}, n_words long, part double, rare array<struct<word:long,near:int>>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    # A multiple of SHARED, so that a shelf's words are of one class.
    shelves = SHARED * (1 + int(max(distinct / SHELF_WORDS, choice.rare_sizes.sum() / SHELF_SIZE) / SHARED))
    rest = (scored.select("row", F.inline("rare")).groupBy(F.pmod("word", F.lit(shelves)).alias("shelf"))
            .applyInArrow(_pick_rare(network, choice.precision, choice.rare_sizes), "row long, rest double")
            .groupBy("row").agg(F.sum("rest").alias("rest")))
    total = F.col("part") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def score_documents(spark, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
