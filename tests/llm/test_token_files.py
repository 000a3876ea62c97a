"""Files of token ids: round trips, and answers equal to plain arrays."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendscope.llm import token_files, word_arrays

DOCS = "doc_id long, text string, path string, id string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    signs = [*"aAbB's  \t\n\x0b\x0c\rllé́ñ漢😀\u0085 İΣς1९.,!", "<|endoftext|>", "'ll", "hello"]
    return ["".join(rng.choice(signs, rng.integers(0, 60))) for _ in range(400)]


def test_encoding_word_by_word_equals_whole_texts(tokenizer_file, texts, monkeypatch):
    plain = Tokenizer.from_file(tokenizer_file)
    ids, counts = token_files.TextEncoder(tokenizer_file).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        plain.encode(text, add_special_tokens=False).ids for text in texts]
    monkeypatch.setattr(word_arrays, "SLICE_BYTES", 50)
    whole = " ".join(texts)
    ids, counts = token_files.TextEncoder(tokenizer_file).encode(pa.array([whole]))
    assert ids.tolist() == plain.encode(whole, add_special_tokens=False).ids and counts.tolist() == [len(ids)]


@pytest.mark.parametrize("count,top", [(0, 1), (1, 1), (70_000, 2), (100_000, 300), (40_000, 1 << 20)])
def test_one_file_answers_like_a_plain_array(count, top):
    ids = np.random.default_rng(count).integers(0, top, count).astype(np.uint32)
    file = token_files.TokenFile(io.BytesIO(token_files.pack_ids(ids, np.array([4, 9]), np.array([0, count // 2]))))
    assert (file.all_ids() == ids).all() and file.n_ids == count
    assert file.doc_ids.tolist() == [4, 9] and file.doc_starts.tolist() == [0, count // 2]
    for at in range(0, count, 9973):
        assert file.id_at(at) == ids[at]
    for token in {0, 7, top, *ids[:3].tolist()}:
        assert file.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert file.count(token) == (ids == token).sum()
        assert file.count(token, count // 3, count // 2) == (ids[count // 3:count // 2] == token).sum()


def test_written_files_read_back_in_order(spark, tokenizer_file, texts, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_BYTES", 2000)
    rows = [(i * 7 % 401 - 100, text, "x", "y") for i, text in enumerate(texts)]
    rows += [(5000, None, "", ""), (5001, "", "", ""), (5002, "twice", "", ""), (5002, "twice", "", ""), (None, "no id", "", "")]
    files = token_files.write_token_files(spark.createDataFrame(rows, DOCS).repartition(4), tokenizer_file, end_id=2)
    assert files.count() > 3
    plain, start = Tokenizer.from_file(tokenizer_file), 0
    read = token_files.read_token_files(files).orderBy("start").collect()
    assert len(read) == len(rows) - 1
    for row, (doc_id, text, *_) in zip(read, sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    ends = token_files.find_token(files, 2).groupBy("doc_id").count().collect()
    assert sum(row["count"] for row in ends) >= len(rows) - 1


def test_no_rows_give_no_files(spark, tokenizer_file):
    files = token_files.write_token_files(spark.createDataFrame([], DOCS), tokenizer_file, end_id=2)
    assert files.collect() == [] and token_files.read_token_files(files).collect() == []
