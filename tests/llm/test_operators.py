"""Operators on small tables built here, odd rows included, against brute force or round trips."""

import os
import textwrap
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from spendscope.llm import (ball_tree, components, licenses, merkle, mixing, passages, pieces, pseudo_likelihood,
                            quality, shards, simhash, word_arrays)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"
# Columns named like the operators' own must not get in their way.
EXTRA = ("x", "y")


def words(seed, count, vocabulary=400):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, count)]


@pytest.fixture(scope="module")
def rows():
    base = [" ".join(words(i, 60 + 7 * i)) for i in range(30)]
    near = base[3].split()
    near[50] = "changed"
    odd = [None, "", " \t\n ", "one", "ñandú 漢字 😀", base[3], base[3], " ".join(near), "same " * 300,
           " ".join(words(99, 20000)), "A b\nC  d e\x0bf", "\n\n\n"]
    texts = base + odd
    return [(i * 3, text, [None, "en", "fr"][i % 3], [None, "a", "b", "ä", ""][i % 5],
             None if text is None else len(text), *EXTRA) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def split(text):
    return [w for w in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]


def test_word_hashes_follow_words_across_slices(monkeypatch, rows):
    texts = [row[1] for row in rows]
    whole = word_arrays.word_hashes(*word_arrays.text_buffers(pa.array(texts)))
    monkeypatch.setattr(word_arrays, "SLICE_BYTES", 64)
    cut = word_arrays.word_hashes(*word_arrays.text_buffers(pa.array(texts)))
    assert (whole[0] == cut[0]).all() and (whole[1] == cut[1]).all()
    flat = [w for t in texts for w in split(t)]
    assert np.diff(whole[1]).tolist() == [len(split(t)) for t in texts]
    assert len(set(zip(flat, whole[0].tolist()))) == len(set(flat)) == len(set(whole[0].tolist()))


def test_packing_balances_every_dimension():
    sizes = np.random.default_rng(1).lognormal(0, 1, (3000, 3))
    bins = shards.pack_vectors(sizes, 8)
    loads = np.array([sizes[bins == b].sum(axis=0) for b in range(8)])
    assert (np.abs(loads / loads.mean(axis=0) - 1) < 0.02).all()


def test_shards_hold_every_row_once_and_keep_light_groups_whole(docs, rows, spark):
    found = shards.assign_shards(docs, shards=4).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    text = {r[0]: r[1] for r in rows}
    assert all(r["size"] == len((text[r.doc_id] or "").encode()) + 1 for r in found)
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    many = spark.createDataFrame([(i, "copy" if i % 3 else f"own {i}") for i in range(3000)], "doc_id long, text string")
    counts = Counter(r.shard for r in shards.assign_shards(many, shards=8).collect())
    assert max(counts.values()) - min(counts.values()) < 20


def test_water_filling_clamps_and_redistributes(spark):
    sources = spark.createDataFrame([("a", 5.0, 10), ("b", 2.0, 100), ("c", 1.0, 90)],
                                    "source string, weight double, source_size long")
    found = {r.source: r.target for r in mixing.water_fill(sources, 3.0).collect()}
    assert found == pytest.approx({"a": 30, "b": 170 * 2 / 3, "c": 170 / 3})


def test_mix_meets_targets_and_repeats_itself(docs, rows):
    mix = mixing.Mix(docs, mixing.cycling_weights(), seed=4)
    found = mix.report().collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    assert {r.copies for r in found} <= {0, 1, 2, 3}
    totals = {}
    for r in found:
        one = totals.setdefault(r.source, [r.source_size, r.target, 0])
        one[2] += r["size"] * r.copies
    assert sum(t[1] for t in totals.values()) == pytest.approx(sum(len(split(r[1])) for r in rows))
    for source, (size, target, taken) in totals.items():
        # What is missing is too little for any document that was not repeated once more.
        spare = [r["size"] for r in found if r.source == source and r["size"] and r.copies == target // size]
        assert target <= 3 * size + 1e-6 and -1e-6 <= target - taken < min(spare, default=1)
    repeated = Counter(r.doc_id for r in mix.repeat(docs).collect())
    assert repeated == {r.doc_id: r.copies for r in found if r.copies}
    again = mixing.Mix(docs.repartition(5), mixing.cycling_weights(), seed=4).report()
    assert {r.doc_id: r for r in found} == {r.doc_id: r for r in again.collect()}


def plain_fingerprint(text, width=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    own = split(lower)
    grams = [" ".join(own[i:i + width]) for i in range(max(1, len(own) - width + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(items, close):
    """Smallest item reachable from each, by comparing all pairs."""
    least = {key: key for key in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if close(items[a], items[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_near_groups_equal_all_pairs(docs, rows):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    least = linked(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert found == {k: (f"{v:016x}", least[k]) for k, v in prints.items()}


@pytest.mark.parametrize("crowd", [2, 32])
def test_close_prints_connect_the_same_prints_when_crowded(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = np.random.default_rng(2)
    centres = [int(c) for c in draw.integers(0, 1 << 62, 6)]
    values = {c ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False))
              for c in centres for _ in range(25)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    edges = simhash.close_prints(spark.createDataFrame([(v,) for v in signed], "print long")).collect()
    mask = (1 << 64) - 1
    assert all(((a & mask) ^ (b & mask)).bit_count() <= 4 for a, b in edges)
    least = linked({v: v & mask for v in signed}, lambda a, b: (a ^ b).bit_count() <= 4)
    through = {v: {v} for v in signed}
    for a, b in edges:
        if through[a] is not through[b]:
            through[a] |= through[b]
            for v in through[b]:
                through[v] = through[a]
    assert {v: min(through[v]) for v in signed} == least


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 301), (301, 300)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for vertex, component in found:
        groups.setdefault(component, set()).add(vertex)
    assert sorted(map(min, groups.values())) == [0, 100, 300]
    assert sorted(map(len, groups.values())) == [2, 30, 41]


def test_licenses_are_told_apart_by_their_words(spark):
    wrapped = licenses.TEMPLATES["MIT"][1].replace(" the ", "\nthe ", 3)
    texts = ["Intro.\nLicensed under the Apache License, Version 2.0.\nMore.", wrapped, None, "",
             "You need a fishing licence to fish here.",
             "This work is licensed under the GNU General Public License, version 3.",
             "This work is licensed under the GNU Affero Lesser Public License, version 2.", "Licensed under CC BY 4.0."]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [
        (0, 1, "Apache-2.0"), (1, 0, "MIT"), (5, 0, "GPL-3.0"), (7, 0, "CC-BY-4.0")]


def test_licenses_in_one_long_line_are_all_found():
    notices = {name: templates[1] for name, templates in licenses.TEMPLATES.items()}
    text = " ".join(" ".join([*words(i, 4000), notice]) for i, notice in enumerate(notices.values()))
    found = licenses.notice_finder(licenses.TEMPLATES)(text + " " + notices["MIT"])
    assert [(line, name) for line, name, *_ in found] == [(0, name) for name in [*notices, "MIT"]]


@pytest.mark.parametrize("width", [40, 60, 72])
def test_wrapped_licenses_are_found_from_their_first_line(width):
    for name, (_, notice) in licenses.TEMPLATES.items():
        lines = textwrap.wrap(notice, width, break_long_words=False)
        text = "Intro.\n\n" + "\n".join(f"# {line}" for line in lines) + "\nMore text."
        found = licenses.notice_finder(licenses.TEMPLATES)(text.replace("conditions: The", "conditions:\n\nThe"))
        assert [(line, license, missing + added) for line, license, _, _, _, missing, added in found] == [(2, name, [])]


@pytest.mark.parametrize("change, license", [
    (("", ""), "GPL-3.0"), (("version 3", "version 2"), "GPL-2.0"), (("GNU General", "GNU Lesser General"), "LGPL-3.0"),
    (("GNU General", "GNU Affero General"), "AGPL-3.0"), (("This program", "This tool"), "GPL-3.0"), (("version 3", "version 7"), None)])
def test_neighbouring_licenses_keep_their_names(change, license):
    find = licenses.notice_finder(licenses.TEMPLATES)
    text = "Some words first. " + licenses.TEMPLATES["GPL-3.0"][1].replace(*change) + " And some after it."
    assert [name for _, name, *_ in find(text)] == ([license] if license else [])
    assert [name for _, name, *_ in find("Licensed under the Apache Software License, Version 1.1.")] == ["Apache-1.1"]


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.integers(-20, 20, (300, 4)), np.tile(draw.integers(-20, 20, 4), (60, 1))])
    data = [(i * 2, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9003, []), (9005, [1, 2])]
    vectors = spark.createDataFrame(data, "id long, point array<long>")
    found = ball_tree.top_products(vectors, F.col("id") % 5 == 0, k=7, shard_rows=80, block_rows=20).collect()
    expected = []
    for i in range(0, len(points)):
        if i * 2 % 5 == 0:
            scores = points @ points[i]
            best = sorted((-s, j * 2) for j, s in enumerate(scores.tolist()) if j != i)[:7]
            expected += [(i * 2, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected + [])


def test_components_are_scaled_and_floored_or_the_vector_is_left_out(spark):
    nan, inf = float("nan"), float("inf")
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(
        [[0.5, -0.01], [1.0, None], [nan, 1.0], [inf, 1.0], [], None])], "id int, v array<float>")
    found = [r[0] for r in vectors.orderBy("id").select(ball_tree.scaled("v")).collect()]
    assert found == [[32, -1], None, None, None, [], None]


def test_ball_tree_is_exact_beyond_doubles():
    draw = np.random.default_rng(6)
    points = draw.integers(-(1 << 29), 1 << 29, (50, 4))
    tree = ball_tree.build_tree(np.arange(50), points, leaf=8)
    scores, ids = ball_tree.search_tree(tree, np.arange(50), points, 3, np.full(50, np.iinfo(np.int64).min))
    for i in range(50):
        best = sorted((-sum(int(a) * int(b) for a, b in zip(points[i], points[j])), j) for j in range(50) if j != i)[:3]
        assert [(-int(s), int(j)) for s, j in zip(scores[i], ids[i])] == best


def test_pseudo_likelihood_learns_word_order(spark):
    cycle = ["the", "cat", "sat", "on", "a", "mat"]
    ordered = [" ".join(cycle * 40) for _ in range(60)]
    shuffled = " ".join(np.random.default_rng(1).permutation(cycle * 40))
    texts = [*ordered, shuffled, None, ""]
    found = {r.doc_id: r for r in pseudo_likelihood.score_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)).collect()}
    assert found[0].mean_log_likelihood > found[60].mean_log_likelihood + 0.5
    assert found[0].log_likelihood == pytest.approx(240 * found[0].mean_log_likelihood)
    assert [(found[i].n_words, found[i].log_likelihood, found[i].mean_log_likelihood) for i in (61, 62)] == [(0, 0, None)] * 2


def test_pseudo_likelihood_is_the_same_for_any_partitioning(spark, docs, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "BLOCK_WORDS", 3000)
    once, again = ({r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_texts(docs.repartition(n)).collect()}
                   for n in (1, 5))
    assert once == pytest.approx(again, rel=1e-5)


def test_context_tells_rare_words_apart_by_their_endings(spark):
    # Made-up words: those in -ing follow "is", those in -ess follow "the".
    text = lambda i, a, b: f"is w{i}{a} now and the v{i}{b} here"
    texts = [" ".join(text(100 * i + j, "ing", "ess") for j in range(60)) for i in range(60)]
    texts += [text(10 ** 6, "ing", "ess"), text(10 ** 6, "ess", "ing")]
    found = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[60] > found[61] + 2


@pytest.mark.parametrize("held", [1 << 16, 60])
def test_pseudo_likelihood_counts_every_word_by_itself(spark, monkeypatch, held):
    monkeypatch.setattr(pseudo_likelihood, "FREQUENT", held)
    names = [f"w{i}" for i in range(2000)]
    hashes = word_arrays.word_hashes(*word_arrays.text_buffers(pa.array([" ".join(names)])))[0] & np.uint64(0xFFFF)
    seen = {}
    often, once = next((seen[h], name) for name, h in zip(names, hashes.tolist()) if seen.setdefault(h, name) != name)
    filler = " ".join(f"f{i}" for i in range(80))
    texts = [often, once, *[f"{filler} {filler} {often}"] * 40]
    found = {r.doc_id: r for r in pseudo_likelihood.score_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].log_likelihood > found[1].log_likelihood + 1


@pytest.mark.parametrize("held", [1 << 14, 60])
def test_context_picks_among_words_of_one_class(spark, monkeypatch, held):
    # Made-up words of one ending, equally often: one follows "is", the other "the".
    monkeypatch.setattr(pseudo_likelihood, "FREQUENT", held)
    filler = " ".join(f"f{i}" for i in range(80))
    texts = ["is running now", "the evening here", "is evening now", "the running here",
             *[f"{filler} " * 4, "is running now the evening here " * 2] * 60]
    found = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0] + found[1] > found[2] + found[3] + 1


def test_words_of_a_class_share_all_its_probability():
    draw = np.random.default_rng(2)
    own, hidden = np.arange(300) % 7, draw.normal(0, 0.5, (300, pseudo_likelihood.HIDDEN)).astype(np.float32)
    hidden[own == 3] += 1
    weights = pseudo_likelihood.word_weights(
        pseudo_likelihood.hidden_sums(hidden, own, 7), np.bincount(own), 4 * np.eye(pseudo_likelihood.HIDDEN))
    logs = np.stack([pseudo_likelihood.choice_logs(hidden, np.full(300, word), *weights) for word in range(7)])
    assert np.exp(logs).sum(axis=0) == pytest.approx(np.ones(300), rel=1e-4)
    assert (logs.argmax(axis=0)[own == 3] == 3).mean() > 0.9


def test_merkle_edits_match_their_definition(docs, rows):
    import hashlib
    texts = {r[0]: r[1] or "" for r in rows}
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in merkle.compare_edits(docs).collect()}
    for i, key in enumerate(order):
        own, after, r = texts[key], texts[order[(i + 1) % len(order)]], found[key]
        m = len(own) // 3
        edited = own[:len(own) - m] + after[:m]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (own == edited)
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1 if own == edited else r.near_edited < 1 or "same" in own)
    assert found[9].fingerprint == found[105].fingerprint == found[108].fingerprint
    assert len({r.fingerprint for r in found.values()}) == len(set(texts.values()))


def test_merkle_branches_locate_an_edit(spark):
    one = "a\nb\n\nc\nd\n\ne"
    pair = spark.createDataFrame([(one, one.replace("d", "D"))], "a string, b string")
    changed = merkle.edited_pieces(merkle.leaf_hashes(F.col("a")), merkle.leaf_hashes(F.col("b")))
    assert pair.select(changed).first()[0] == [(1, 1)]


def test_quality_views_teach_each_other(spark):
    draw = np.random.default_rng(8)
    rows = []
    for i in range(600):
        good = i % 3 > 0
        own = words(i, int(draw.integers(30, 90)))
        text = " ".join(own) if good else "!! ".join(own).upper()
        rows.append((i, text, "en", "press" if good == (draw.random() < 0.9) else "forum", len(text)))
    rows += [(900, None, None, None, None), (901, "", "en", "press", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 4)] + [(1, None)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    found = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    assert len(found) == 602
    right = [(found[i].quality_score >= 0.5) == (i % 3 > 0) for i in range(600) if i % 4]
    assert np.mean(right) > 0.98
    by_metadata = [(found[i].metadata_score >= 0.5) == (i % 3 > 0) for i in range(600) if i % 4]
    assert np.mean(by_metadata) > 0.8
    assert quality.train_quality(docs, labels.limit(0)) is None
    assert quality.score_quality(docs, None).filter("quality_score is not null").isEmpty()


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_models_own_and_decode_back(docs, rows, model_path):
    import sentencepiece
    plain = sentencepiece.SentencePieceProcessor(model_file=model_path)
    encoded = pieces.encode_texts(docs, model_path)
    found = {r.doc_id: r for r in encoded.collect()}
    texts = {r[0]: r[1] for r in rows}
    assert {k: r.piece_ids for k, r in found.items()} == {
        k: None if t is None else plain.encode(t) for k, t in texts.items()}
    assert all(r.restored for r in found.values())
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, model_path).collect()} == texts


def test_chain_finds_the_best_ascending_matches():
    at, source_at = np.array([0, 10, 20, 30, 40, 12]), np.array([100, 110, 5, 130, 140, 900])
    best = passages.chain(at, source_at)[0]
    assert at[best].tolist() == [0, 10, 30, 40]


def test_chance_matches_around_a_passage_leave_it_whole():
    by_chance = np.arange(30) % 2 == 0
    matched = np.concatenate([by_chance, np.ones(52, dtype=bool), by_chance])
    (start, stop, hits), = passages.stretches(matched)
    assert start <= 30 and stop >= 82 and hits >= 0.8 * (stop - start)


def test_passages_are_found_with_edits_and_cut(spark):
    passage = words(1000, 120, 10 ** 6)
    edited = passage.copy()
    edited[60] = "new"
    own = lambda seed, n=80: words(seed, n, 10 ** 6)
    texts = [own(1) + passage + own(2), own(3) + edited + own(4), own(5), own(6) + passage[:40], passage, [], own(7)]
    rows = [(i, " ".join(t), "keep") for i, t in enumerate(texts)] + [(20, None, "keep")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    found = passages.repeated_passages(docs)
    assert sorted((r.doc_id, r.start_word, r.stop_word) for r in found.collect()) == [(1, 80, 200), (4, 0, 120)]
    left = {r.doc_id: r for r in passages.drop_passages(docs, found).collect()}
    assert set(left) == {0, 1, 2, 3, 5, 6, 20}
    assert split(left[1].text) == texts[1][:80] + texts[1][200:]
    assert all(left[i].text == rows[i][1] for i in (0, 2, 3, 5, 6)) and left[20].text is None


def test_passages_of_sentences_from_several_texts_are_found(spark):
    own = lambda seed, n=80: words(seed, n, 10 ** 6)
    texts, repeats = [], []
    for i in range(0, 300, 10):
        sentences = [own(5000 + i + j, 20) for j in range(3)]
        texts += [own(6000 + i + j) + sentence + own(7000 + i + j) for j, sentence in enumerate(sentences)]
        texts += [own(8000 + i + j) + sum(sentences, []) + own(9000 + i + j) for j in range(2)]
        repeats.append(len(texts) - 1)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.start_word, r.stop_word) for r in passages.repeated_passages(docs).collect()}
    assert found >= {(i, 80, 140) for i in repeats}


def test_a_line_repeated_inside_texts_makes_one_row_per_pair(spark):
    line, own = words(1, 40, 10 ** 6), lambda seed: words(seed, 60, 10 ** 6)
    texts = [own(i) + (line + words(100 + i, 2, 10 ** 6)) * 20 + own(50 + i) for i in range(20)]
    frame = pd.DataFrame([(1, 0, at, 70) for at in range(0, 2000, 14)], columns=["doc", "source", "at", "source_at"])
    [pair] = passages._chains(frame).itertuples()
    assert pair.own_spans[0] == 0 and len(pair.own_spans) == 2 and pair.source_spans == [6, 142]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, " ".join(texts[0]))],
                                 "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(1, 20)) and all(r.stop_word - r.start_word > 800 for r in found)


def test_no_rows_give_no_quality_model(spark, empty):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    model = quality.train_quality(empty, labels)
    assert model is None and quality.score_quality(empty, model).isEmpty()


def test_vectors_without_an_id_are_no_neighbours(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (None, [9, 9])], "id long, point array<long>")
    found = ball_tree.top_products(vectors, F.lit(True)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 11), (2, 1, 1, 11)]


@pytest.mark.parametrize("operator", [
    shards.assign_shards, simhash.near_groups, licenses.scan_licenses, pseudo_likelihood.score_texts,
    merkle.compare_edits, passages.repeated_passages,
    lambda docs: mixing.Mix(docs, mixing.cycling_weights()).report()])
def test_empty_tables_give_no_rows(empty, operator):
    assert operator(empty).isEmpty()
