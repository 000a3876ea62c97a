"""SentencePiece encoding and decoding with a forward pass over shared prefixes.

Texts are cut into words that carry the mark for the space before them. The distinct words of a
slice are sorted, which is the order of a depth-first walk through their trie, and a stack
holds the forward state of every prefix of the current word. The next word starts from the
states of the prefix it shares with the last.

The state of a prefix is the last piece of its best segmentation. In a byte-pair model that piece
is the one that the merges leave unchanged next to the piece before it, so the result is what the
merges give, without running them on every word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.word_arrays import row_slices

MARK = "▁"
WORDS_HELD = 500_000
PAIRS_HELD = 500_000
_MARKED = re.compile(r" *[^ \n\r\t]+| +|[\n\r\t]")


class PieceCoder:
    """Encodes and decodes with the pieces of a SentencePiece byte-pair model.

    The model must fall back to bytes, keep white space and mark the text's start, as models do
    that restore every text exactly.
    """

    def __init__(self, model: bytes):
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = known.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_ids, self.ids, self.scores = {}, {}, {}
        for i in range(size):
            piece = known.id_to_piece(i)
            if known.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:-1], 16)])
            elif not (known.is_control(i) or known.is_unknown(i) or known.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, known.get_score(i)
                self.bytes_of[i] = piece.replace(MARK, " ").encode()
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes")
        self.sizes = np.array([len(b) for b in self.bytes_of])
        self.starts = np.append(0, np.cumsum(self.sizes))
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        # Every ending of a piece; those that are pieces hold which pieces they may follow.
        self.endings: dict[str, dict[str, bool] | None] = {p[i:]: None for p in self.ids for i in range(len(p))}
        self.endings.update((p, {}) for p in self.ids)
        self.pairs = 0
        self._forget()

    def _forget(self) -> None:
        self.table: dict[str, int] = {}
        self.found, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        if self.pairs > PAIRS_HELD:
            self.endings.update((p, {}) for p in self.ids)
            self.pairs = 0

    def merge(self, text: str) -> list[str]:
        """Join the neighbours that make the best-scored piece until none make one."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are (before: empty at the start)."""
        self.pairs += 1
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Piece ids of each distinct word, in sorted order."""
        endings, ids = self.endings, self.ids
        last, states = "", [""]
        for word in sorted(words):
            shared = 0
            for one, two in zip(last, word):
                if one != two:
                    break
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # A character without a piece takes part in no merge. Its state is empty, so any piece may follow it.
                state = ""
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    answers = endings.get(piece, False)
                    if answers is False:  # no longer piece ends here either
                        break
                    if answers is not None:
                        before = states[start]
                        fits = answers.get(before)
                        if fits is None:
                            fits = answers[before] = self._follows(before, piece)
                        if fits:
                            state = piece
                            break
                states.append(state)
            found, end = [], len(word)
            while end:
                piece = states[end]
                if piece:
                    found.append(ids[piece])
                    end -= len(piece)
                else:
                    end -= 1
                    found += [self.byte_ids[b] for b in reversed(word[end].encode("utf-8", "replace"))]
            yield word, found[::-1]
            last = word

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids start (plus the end)."""
        words, counts = [], []
        for text in texts:
            own = _MARKED.findall(" " + text) if text else []
            words += own
            counts.append(len(own))
        if len(self.table) > WORDS_HELD:
            self._forget()
        new = {w.replace(" ", MARK): w for w in set(words).difference(self.table)}
        found, sizes = [], []
        for word, ids in self.segment(new):
            self.table[new[word]] = len(self.table)
            found += ids
            sizes.append(len(ids))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64))
        self.found = np.append(self.found, np.array(found, np.int32))
        ends = self.ends
        at = np.fromiter(map(self.table.__getitem__, words), np.int64, len(words))
        ids = gather(self.found, ends[at], ends[at + 1] - ends[at])
        bounds = np.append(0, np.cumsum(ends[at + 1] - ends[at]))
        return ids, bounds[np.append(0, np.cumsum(counts, dtype=np.int64))]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of rows of piece ids; bytes that don't form a character become U+FFFD."""
        data = gather(self.flat, self.starts[ids], self.sizes[ids]).tobytes()
        at = np.append(0, np.cumsum(self.sizes[ids]))[bounds].tolist()
        return [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that start at ``starts``, one after another."""
    shift = np.repeat(starts - np.append(0, np.cumsum(sizes))[:-1], sizes)
    return values[shift + np.arange(len(shift))]


@lru_cache(maxsize=1)
def coder(model: bytes) -> PieceCoder:
    """The coder of a model, kept by a worker from task to task."""
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                 round_trip: bool = True) -> DataFrame:
    """(id, piece_ids, restored): every whole text's pieces and whether decoding gives it back.

    ``restored`` is null unless ``round_trip``. Null texts have null pieces, empty ones none. The
    mark's own character decodes as a space, as in every such model. The model file (under 1 MB)
    is read by the driver and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = coder(model)
        for batch in batches:
            for part in row_slices(batch, "text"):
                null = part.column("text").is_null().to_numpy(zero_copy_only=False)
                texts = part.column("text").fill_null("").to_pylist()
                ids, bounds = known.encode(texts)
                same = [a == b for a, b in zip(known.decode(ids, bounds), texts)] if round_trip else [None] * len(texts)
                yield pa.record_batch({
                    "id": part.column("id"),
                    "piece_ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids),
                                                          mask=pa.array(null)),
                    "restored": pa.array(same, pa.bool_())})

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, piece_ids array<int>, restored boolean").withColumnRenamed("id", id_column)


def decode_pieces(rows: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """(id, text) from rows of (id, piece_ids); null pieces give null."""
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = coder(model)
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column("piece_ids")[i].values
                text = None if ids is None else known.decode(ids.to_numpy(), np.array([0, len(ids)]))[0]
                yield pa.record_batch({"id": batch.column("id").slice(i, 1), "text": pa.array([text], pa.string())})

    kind = rows.select(id_column).schema[0].dataType.simpleString()
    return rows.select(F.col(id_column).alias("id"), "piece_ids").mapInArrow(
        run, f"id {kind}, text string").withColumnRenamed("id", id_column)


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark, data_dir: str) -> DataFrame:
    """Piece ids of all documents, each decoded again as a check."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(docs, default_model()).withColumn("n_pieces", F.size("piece_ids"))
