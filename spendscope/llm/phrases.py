"""Phrases whose words keep company: collocations per language, counted by sorting suffixes.

A suffix is a place in a text read on for as many words as the longest phrase has. Suffixes are
routed by their leading words, so that all occurrences of a phrase meet in one group, and each group
sorts pointers to them with a three-way quicksort on one word at a time: suffixes whose word equals
the pivot form a partition that is sorted on by the next word, and the size of such a partition is the
number of occurrences of the phrase read so far. Partitions too small for a phrase are abandoned.

Two tables of fixed size go to all tasks. One marks words that occur often enough to be part of a
phrase; the other marks words so common that pairs of them are spread by all their words. Both are hashed,
so at any size they fit, and a word marked by mistake costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spendscope.llm.word_arrays import byte_slices, mix, row_slices, text_buffers
from spendscope.session import materialize

BLOCK_WORDS = 1 << 20
#: Suffixes that one group sorts, on average.
GROUP_WORDS = 1 << 21
#: From this count on, a word is common: the phrases after a pair of such words are spread over the groups.
COMMON_WORDS = 1 << 20
TABLE_BITS = 1 << 24

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = _BREAK


class _Words:
    """The words of many texts in a row: their bytes, lengths, languages and pieces."""

    def __init__(self):
        self.parts, self.count, self.pieces, self.langs = [], 0, 0, {}

    def add(self, texts: pa.Array, langs: pa.Array) -> None:
        data, offsets = text_buffers(texts)
        codes = np.array([self.langs.setdefault(lang, len(self.langs)) for lang in langs.to_pylist()], np.int32)
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        # Only a text on its own can be longer than a slice.
        for part in byte_slices(data, _KIND == _WORD) if len(texts) == 1 else [data]:
            kind = _KIND[part]
            inside = kind == _WORD
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            if len(texts) > 1:
                first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            text = np.searchsorted(offsets, starts, side="right") - 1 if len(texts) > 1 else np.zeros(len(starts), int)
            breaks = np.cumsum(kind == _BREAK)
            self.parts.append((_LOWER[part[inside]], ends - starts, codes[text], self.pieces + breaks[starts] + text))
            self.pieces += int(breaks[-1]) if len(breaks) else 0
            self.count += len(starts)
        self.pieces += len(texts)

    def take(self, keep: int = 0):
        """(distinct words, word codes, languages, pieces) held so far; the last ``keep`` words stay for the next call."""
        data, lengths, langs, pieces = (np.concatenate(part) for part in zip(*self.parts))
        ends = np.append(0, np.cumsum(lengths))
        words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        at = max(0, len(lengths) - keep)
        self.parts, self.count = [(data[ends[at]:], lengths[at:], langs[at:], pieces[at:])], len(lengths) - at
        return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), langs, pieces


def _blocks(batches: Iterator[pa.RecordBatch], keep: int):
    """Blocks of words, their language names, and how many words at the end belong to the next block."""
    words = _Words()
    for batch in batches:
        for part in row_slices(batch, "text"):
            words.add(part.column("text"), part.column("lang"))
            if words.count >= BLOCK_WORDS:
                yield *words.take(keep), list(words.langs), keep
    if words.count:
        yield *words.take(), list(words.langs), 0


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) per block; the row with an empty word counts all words of the language."""
    for vocabulary, codes, langs, _, names, _ in _blocks(batches, 0):
        keys, counts = np.unique(langs.astype(np.int64) * len(vocabulary) + codes, return_counts=True)
        lang, code = np.divmod(keys, len(vocabulary))
        totals = np.bincount(lang, weights=counts, minlength=len(names)).astype(np.int64)
        names = pa.array(names, pa.string())
        words = vocabulary.take(pa.array(code)).cast(pa.binary()).cast(pa.string())
        yield pa.record_batch({"lang": names.take(pa.array(lang)), "word": words, "n": pa.array(counts)})
        yield pa.record_batch({"lang": names, "word": pa.array([""] * len(names)), "n": pa.array(totals)})


def _marks(words: DataFrame, least: int) -> np.ndarray:
    """A table of ``TABLE_BITS`` bits in which the hashes of words counted ``least`` times or more are set."""
    slot = F.pmod(F.xxhash64("word"), F.lit(TABLE_BITS)) + 1  # buckets of bits start at 1
    rows = (words.filter((F.col("n") >= least) & (F.col("word") != "")).groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in rows:
        at = (row["part"] - 1) * len(row["bits"])
        table[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = np.mod(hashes.view(np.int64), TABLE_BITS)
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _distinct(lang: np.ndarray, columns: list[np.ndarray], counts: np.ndarray, size: int):
    """The different rows of language and word columns, in order, with their counts summed."""
    rank, span = lang.astype(np.int64), int(lang.max(initial=0)) + 1
    for column in columns:
        if span * (size + 1) >= 1 << 62:
            values, rank = np.unique(rank, return_inverse=True)
            span = len(values)
        rank, span = rank * (size + 1) + column + 1, span * (size + 1)
    order = np.argsort(rank, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(rank[order]) > 0)) if len(order) else order
    rows = order[first]
    return lang[rows], [c[rows] for c in columns], np.add.reduceat(counts[order], first) if len(order) else counts


def _suffixes(longest: int, groups: int, frequent: np.ndarray, common: np.ndarray):
    """Suffixes for each language and group, every different one of a block once.

    ``suffixes`` holds ``longest`` places in ``words`` for each, the place of an empty word where none is left,
    and ``n`` its copies. Where ``only`` is not 0, suffixes count for phrases of that many words only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vocabulary, codes, langs, pieces, names, keep in _blocks(batches, longest - 1):
            hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in vocabulary.to_pylist()], np.uint64)
            use, crowd = _marked(frequent, hashes), _marked(common, hashes)
            starts = np.flatnonzero(use[codes[:len(codes) - keep]])
            columns, going = [codes[starts]], np.ones(len(starts), bool)
            for step in range(1, longest):
                place = np.minimum(starts + step, len(codes) - 1)
                going = going & (starts + step < len(codes)) & (pieces[place] == pieces[starts]) & use[codes[place]]
                columns.append(np.where(going, codes[place], -1))
            pairs = columns[1] >= 0
            lang, columns, counts = _distinct(langs[starts[pairs]], [c[pairs] for c in columns],
                                              np.ones(pairs.sum(), np.int64), len(vocabulary))

            def route(some: np.ndarray, length: int, only: int) -> Iterator[pa.RecordBatch]:
                kept = [c[some] if i < length or not only else np.full(some.sum(), -1) for i, c in enumerate(columns)]
                rows = lang[some], kept, counts[some]
                if only:
                    rows = _distinct(*rows, len(vocabulary))
                key = np.zeros(len(rows[0]), np.uint64)
                for column in rows[1][:length]:
                    key = mix(key + hashes[column])
                yield from _group_rows(vocabulary, names, *rows, (key % np.uint64(groups)).astype(np.int64), only)

            spread = crowd[columns[0]] & crowd[columns[1]]
            yield from route(~spread, 2, 0)
            for length in range(2, longest + 1):
                yield from route(spread & (columns[length - 1] >= 0), length, length)
    return run


def _group_rows(vocabulary: pa.Array, names: list[str], lang: np.ndarray, columns: list[np.ndarray], counts: np.ndarray,
                group: np.ndarray, only: int) -> Iterator[pa.RecordBatch]:
    """One row per language and group, each with a list of its own words."""
    if not len(lang):
        return
    order = np.lexsort((group, lang))
    lang, group, counts = lang[order], group[order], counts[order]
    begins = np.flatnonzero(np.append(True, (np.diff(lang) != 0) | (np.diff(group) != 0)))
    rows = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(lang))))
    size = len(vocabulary) + 1
    keys = (rows * size)[:, None] + np.stack([column[order] + 1 for column in columns], axis=1)
    used, places = np.unique(keys.reshape(-1), return_inverse=True)
    row, word = np.divmod(used, size)
    bounds = np.searchsorted(row, np.arange(len(begins) + 1))
    spelled = pa.concat_arrays([pa.array([b""], pa.large_binary()), vocabulary]).take(pa.array(word)).cast(pa.binary())
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spelled), b" ").cast(pa.string())
    ends = np.append(begins, len(lang))
    lists = lambda values, width: pa.ListArray.from_arrays(pa.array(ends * width, pa.int32()), pa.array(values, pa.int32()))
    yield pa.record_batch({
        "lang": pa.array(names, pa.string()).take(pa.array(lang[begins])), "group": pa.array(group[begins]),
        "only": pa.array(np.full(len(begins), only, np.int32)), "words": texts,
        "suffixes": lists(places.reshape(-1) - np.repeat(bounds[rows], len(columns)), len(columns)), "n": lists(counts, 1)})


def sort_suffixes(words: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases that occur ``least`` times or more, by three-way quicksort of pointers to suffixes.

    ``words`` has a row per suffix, filled up with -1, and ``counts`` its copies. Returns
    (number of words, a pointer to a suffix that begins with the phrase, occurrences). All partitions of a round
    are split at once, each by the word of its middle suffix, and those below ``least`` are abandoned.
    """
    longest, found = words.shape[1], []
    pointers, sizes, depths = np.arange(len(words)), np.array([len(words)]), np.zeros(1, np.int64)
    flat = words.reshape(-1)
    while len(pointers):
        partition = np.repeat(np.arange(len(sizes)), sizes)
        keys = flat[pointers * longest + depths[partition]]
        pivots = keys[np.cumsum(sizes) - sizes + sizes // 2]
        own = pivots[partition]
        weights = counts[pointers]
        kept = []
        for side in (keys < own, keys == own, keys > own):
            inside, members = partition[side], pointers[side]
            total = np.bincount(inside, weights=weights[side], minlength=len(sizes)).astype(np.int64)
            kept.append((inside, members, total, total >= least))
        inside, members, total, stays = kept[1]
        stays &= pivots >= 0
        number = np.bincount(inside, minlength=len(sizes))
        some = np.flatnonzero(stays)
        pointer = members[(np.cumsum(number) - number)[some]]
        for depth in np.unique(depths[some]):
            of_depth = depths[some] == depth
            found.append((int(depth) + 1, pointer[of_depth], total[some][of_depth]))
        stays &= depths + 1 < longest
        kept[1] = (inside, members, total, stays)
        pointers = np.concatenate([members[stays[inside]] for inside, members, _, stays in kept])
        numbers = [np.bincount(inside, minlength=len(sizes))[stays] for inside, _, _, stays in kept]
        depths = np.concatenate([depths[kept[0][3]], depths[stays] + 1, depths[kept[2][3]]])
        sizes = np.concatenate(numbers)
    return found


def _count_group(longest: int, least: int):
    """Count the phrases of two or more words in one group's suffixes."""
    schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        for only in pc.unique(rows.column("only")).to_pylist():
            some = rows.filter(pc.equal(rows.column("only"), only)).combine_chunks()
            column = lambda name: some.column(name).combine_chunks()
            lists, suffixes = pc.split_pattern(column("words"), " "), column("suffixes")
            coded = lists.flatten().dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            codes = np.where(pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes], -1, codes)
            begins = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))[:-1]
            shift = np.repeat(begins, pc.list_value_length(suffixes).to_numpy(zero_copy_only=False))
            words = codes[suffixes.flatten().to_numpy(zero_copy_only=False) + shift].reshape(-1, longest)
            counts = column("n").flatten().to_numpy(zero_copy_only=False)
            for size, pointers, totals in sort_suffixes(words, counts, least):
                if size == only or (size > 1 and not only):
                    parts = [coded.dictionary.take(pa.array(words[pointers, i])) for i in range(size)]
                    found.append(pa.table([pa.repeat(key[0], len(pointers)), pa.array(np.full(len(pointers), size, np.int32)),
                                           pc.binary_join_element_wise(*parts, " "), pa.array(totals)], schema=schema))
        return pa.concat_tables(found)
    return run


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, common: int = COMMON_WORDS,
                  group_words: int = GROUP_WORDS) -> DataFrame:
    """(lang, size, phrase, n): words and phrases of up to ``longest`` words with ``least`` or more occurrences.

    ``docs`` has text and lang. Upper-case A-Z count as lower case. Texts are cut into pieces at
    ``.,;:!?`` and line ends, and pieces into words at blanks and tabs; no phrase spans two pieces. Overlapping
    occurrences all count. Null texts have no words; texts without a language belong to ``und``. The row of
    each language with size 0 and an empty phrase counts all its words, rare ones included.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).filter("text is not null")
    words = materialize(texts.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word")
                        .agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("word") == "")), "word-counts")
    total = words.filter("word = ''").agg(F.sum("n")).first()[0] or 0
    suffixes = texts.mapInArrow(
        _suffixes(longest, max(1, total // group_words), _marks(words, least), _marks(words, common)),
        "lang string, group long, only int, words string, suffixes array<int>, n array<int>")
    phrases = suffixes.groupBy("lang", "group").applyInArrow(
        _count_group(longest, least), "lang string, size int, phrase string, n long")
    alone = words.select("lang", F.when(F.col("word") == "", 0).otherwise(1).alias("size"), F.col("word").alias("phrase"), "n")
    return alone.union(phrases)


def cut_score(both: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * both * both / (left * right))``, exact for counts below 10**14."""
    wide = lambda c: c.cast("decimal(14,0)")
    above, below = wide(both) * wide(both) * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right)
    return ((above - above % below) / below).cast("long")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of every language whose words occur together more than apart.

    A phrase of 2 to ``longest`` words with ``least`` or more occurrences can be cut after each of its words but the last;
    its score is the lowest that :func:`cut_score` gives, at the first such cut. A phrase is left out if a longer
    one that holds it has half its occurrences or more. Returns lang, rank, phrase, a (occurrences), l and r (those of
    the parts at the cut), n (words of the language) and score. Ties in score go to the more frequent phrase,
    then to the smaller text in byte order. See :func:`count_phrases` for words, nulls and languages.
    """
    counts = materialize(count_phrases(docs, longest, least), "phrase-counts")
    phrases = counts.filter("size > 1")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.select("lang", "phrase", "n", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "k", F.col("n").alias("a"), part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    count_of = lambda name, count: counts.filter("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")))
    # Every phrase inside a longer one, with the longer one's count.
    starts = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1))
    inner = (phrases.filter("size > 2").select("lang", "phrase", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("lang", "phrase", "n", "length", starts.alias("start"))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    totals = counts.filter("size = 0").select("lang", F.col("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                           "n", "cut.score")


def document_collocations(spark, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
