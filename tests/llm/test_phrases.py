"""Collocations against plain counting over small texts, odd rows included."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, n string"


def plain_counts(rows, longest):
    """n of every language, and how often each run of up to ``longest`` words occurs."""
    lower = {c: c + 32 for c in range(65, 91)}
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return total, found


def plain_collocations(rows, longest, least, best):
    total, found = plain_counts(rows, longest)
    out = []
    for lang, counts in found.items():
        known = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in known.items():
            holders = [b for longer, b in known.items() if len(longer) > len(phrase)
                       and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))]
            if any(100 * b >= 50 * a for b in holders):
                continue
            score, k = min((1000000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, i + 1, text.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, text, l, r) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    draw = lambda count: rng.choice(["The", "the", "of", "new", "york", "Äpfel", "漢字", "x.y", "a,b", "|"], count,
                                    p=[.1, .2, .2, .1, .1, .1, .05, .05, .05, .05])
    texts = ["".join(w + rng.choice([" ", "\t", ". ", "\n", "  "], p=[.7, .1, .1, .05, .05]) for w in draw(80))
             for _ in range(60)]
    odd = [None, "", " \t\n", "...", "the of", "same " * 400, " ".join(draw(5000)), texts[0], texts[0], "Éé ÉÉ"]
    langs = ["en", None, "und", "fr"]
    return [(i, text, langs[i % 4], "x", "y") for i, text in enumerate(texts + odd)]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_plain_counting(spark, rows, longest):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = phrases.collocations(docs, longest=longest, best=25)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, longest, 10, 25)


def test_common_pairs_and_groups_change_no_count(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(2)
    counted = [sorted(tuple(r) for r in phrases.count_phrases(docs, **how).collect())
               for how in ({}, {"common": 20, "group_words": 500})]
    total, found = plain_counts(rows, 3)
    plain = [(lang, len(p), " ".join(p), n) for lang, counts in found.items() for p, n in counts.items() if n >= 10]
    assert counted[0] == counted[1] == sorted(plain + [(lang, 0, "", n) for lang, n in total.items()])


def test_blocks_overlap_and_slices_part_no_word(monkeypatch, rows):
    import pyarrow as pa
    from spendscope.llm import word_arrays
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 50)
    monkeypatch.setattr(word_arrays, "SLICE_BYTES", 64)
    batch = pa.record_batch({"text": [r[1] for r in rows if r[1]], "lang": [r[2] or "und" for r in rows if r[1]]})
    everything = np.full(phrases.TABLE_BITS // 8, 255, np.uint8)
    counts = Counter()
    for part in phrases._suffixes(3, 1, everything, everything * 0)([batch]):
        for row in part.to_pylist():
            words = row["words"].split(" ")
            for i, n in enumerate(row["n"]):
                suffix = tuple(words[p] for p in row["suffixes"][3 * i:3 * i + 3] if words[p])
                counts.update({(row["lang"], suffix[:k]): n for k in range(2, len(suffix) + 1)})
    _, found = plain_counts(rows, 3)
    assert counts == Counter({(lang, p): n for lang, c in found.items() for p, n in c.items() if len(p) > 1})


def test_sorted_partitions_are_counts():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 6, (3000, 3))
    words[rng.random(3000) < .2, 2] = -1
    copies = rng.integers(1, 4, 3000)
    plain = Counter()
    for row, n in zip(words.tolist(), copies.tolist()):
        for k in (1, 2, 3):
            if row[k - 1] >= 0:
                plain[tuple(row[:k])] += n
    found = {tuple(words[p, :size].tolist()): int(n) for size, pointers, totals in phrases.sort_suffixes(words, copies, 40)
             for p, n in zip(pointers, totals)}
    assert found == {p: n for p, n in plain.items() if n >= 40}


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 9_999_999_999_937, 98_765_432_109_876, 12_345_678_901_234
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert row.select(phrases.cut_score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 1000000 * a * a // (l * r)


def test_no_rows_give_no_phrases(spark):
    empty = spark.createDataFrame([], DOCS)
    assert phrases.collocations(empty).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, None, None, "", "")], DOCS)).collect() == []
