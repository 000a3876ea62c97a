"""Token ids of whole corpora in compressed files that answer questions without being unpacked.

Documents are encoded in the order of their ids and written as files of bounded size. A file holds its
ids as a wavelet matrix: one plane of bits for each bit of an id, highest first. After each plane the ids are
dealt again, those with a zero first, both in their old order. The count of ones before any place (rank) then leads from an
id's place in one plane to its place in the next, and back (select). So one file gives the id at
any place, the number of occurrences of an id, and the places where it occurs, by reading a few blocks of bits.

File layout, little-endian: the magic text, the length of the packed directory as an unsigned 64-bit integer, the
directory, then the blocks. The directory is a JSON line with the sizes, followed by arrays of 64-bit integers:
document ids, the first place of every document, the zeros of every plane, and for every plane and block its offset
and the ones before it. The directory and each block are compressed with zstandard.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.word_arrays import IS_SPACE, byte_slices, row_slices, text_buffers
from spendscope.session import materialize, new_output_dir

MAGIC = b"IDPLANES"
BLOCK_BITS = 1 << 15
#: Ids after which a file ends with the document at hand.
FILE_IDS = 1 << 22
#: Text bytes that one task encodes, on average.
TASK_BYTES = 1 << 24
#: Text bytes in which equal words are looked for at once.
SLICE_BYTES = 1 << 22
#: Words after which the older half of the known words is dropped, but for those met again.
KNOWN_WORDS = 250_000
#: Tasks that read files at most; at more files, each reads several.
MOST_TASKS = 10_000


# Kinds of bytes. Runs of letters, single digits and runs of signs are tokenized by themselves.
# Bytes of other alphabets, and the signs that special tokens begin and end with, may belong to what is beside them.
_LETTER, _DIGIT, _SIGN, _OTHER = 1, 2, 3, 4
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _SIGN
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[ord(c) for c in "<|>"]] = _OTHER
_KIND[IS_SPACE] = 0
#: Words that neither normalization nor splitting changes.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


class TextEncoder:
    """Encodes many texts, each different word once.

    For tokenizers that lower-case texts, drop white space, and part letters, digits and signs before they look for
    pieces. The ids are those of whole texts.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer, self.bare, self.known = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file), {}
        self.older = {}
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {}
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        spelled = [word.decode("utf-8") for word in new]
        plain = [bool(_PLAIN.fullmatch(word)) for word in spelled]
        at_once = self.bare.encode([w for w, p in zip(spelled, plain) if p], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(at_once.ids, np.uint32)
        ends = np.searchsorted(np.array(at_once.word_ids, np.int64), np.arange(sum(plain)), side="right") * 4
        data, start = ids.tobytes(), 0
        for word, end in zip((w for w, p in zip(new, plain) if p), ends.tolist()):
            self.known[word], start = data[start:end], end
        rest = [i for i, p in enumerate(plain) if not p]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([spelled[i] for i in rest], add_special_tokens=False)):
            self.known[new[i]] = np.array(found.ids, np.uint32).tobytes()
        return [self.known[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. A null text has none."""
        data, offsets = text_buffers(texts)
        found, counts = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for part in byte_slices(data) if len(texts) == 1 else [data]:
            bounds = offsets if len(texts) > 1 else np.array([0, len(part)])
            kind = _KIND[part]
            inside = kind > 0
            first = inside.copy()
            before, after = kind[:-1], kind[1:]
            first[1:] &= (before == 0) | ((before < _OTHER) & (after < _OTHER) & ((before != after) | (after == _DIGIT))
                                          & ((part[:-1] != ord("'")) | (after != _LETTER)))
            edges = bounds[(bounds > 0) & (bounds < len(part))]
            first[edges] = inside[edges]
            starts = np.flatnonzero(first)
            if not len(starts):
                continue
            if b"|>" not in part.tobytes():  # special tokens count in lower case only
                # A letter before another alphabet's byte may merge with an accent, so it stays.
                upper = (part >= 65) & (part <= 90) & (np.append(part[1:], 0) < 128)
                part = part + upper * np.uint8(32)
            letters = part[inside]
            places = np.append(np.cumsum(inside)[starts] - 1, len(letters))
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)])
            coded = words.dictionary_encode()
            ids = self._ids_of(coded.dictionary.to_pylist())
            sizes = np.array([len(x) // 4 for x in ids])
            codes = coded.indices.to_numpy(zero_copy_only=False)
            own = sizes[codes]
            total = np.append(0, np.cumsum(own))
            shift = (np.cumsum(sizes) - sizes)[codes] - total[:-1]
            found.append(np.frombuffer(b"".join(ids), np.uint32)[np.repeat(shift, own) + np.arange(total[-1])])
            counts += np.diff(total[np.searchsorted(starts, bounds)])
        return np.concatenate(found), counts


@functools.cache
def _encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for all tasks of a worker, which keeps the words it knows."""
    return TextEncoder(tokenizer_file)


def pack_ids(ids: np.ndarray, doc_ids: np.ndarray, doc_starts: np.ndarray) -> bytes:
    """The bytes of one file."""
    width = max(1, int(ids.max(initial=0)).bit_length())
    packer, blocks, offset = zstandard.ZstdCompressor(level=1), [], 0
    zeros, offsets, ones_before = [], [], []
    ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
    for bit in range(width - 1, -1, -1):
        plane = ids & ids.dtype.type(1 << bit) != 0
        zeros.append(len(ids) - int(plane.sum()))
        ones = 0
        for at in range(0, max(1, len(ids)), BLOCK_BITS):
            bits = plane[at:at + BLOCK_BITS]
            block = packer.compress(np.packbits(bits).tobytes())
            offsets.append(offset)
            ones_before.append(ones)
            ones += int(bits.sum())
            offset += len(block)
            blocks.append(block)
        ids = np.concatenate([ids[~plane], ids[plane]])
    sizes = {"ids": len(ids), "docs": len(doc_ids), "width": width, "blocks": len(blocks) // width}
    arrays = np.concatenate([doc_ids, doc_starts, zeros, np.append(offsets, offset), ones_before]).astype("<i8")
    directory = packer.compress(json.dumps(sizes).encode() + b"\n" + arrays.tobytes())
    return b"".join([MAGIC, len(directory).to_bytes(8, "little"), directory, *blocks])


class TokenFile:
    """One file of token ids, read block by block from a handle with ``seek`` and ``read``."""

    def __init__(self, handle):
        self.handle, self.unpacker, self.held = handle, zstandard.ZstdDecompressor(), {}
        if handle.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a file of token ids")
        length = int.from_bytes(handle.read(8), "little")
        head, _, arrays = self.unpacker.decompress(handle.read(length)).partition(b"\n")
        sizes = json.loads(head)
        self.begin = len(MAGIC) + 8 + length
        self.n_ids, self.width, n_docs, n_blocks = sizes["ids"], sizes["width"], sizes["docs"], sizes["blocks"]
        cuts = np.cumsum([n_docs, n_docs, self.width, self.width * n_blocks + 1])
        self.doc_ids, self.doc_starts, self.zeros, self.offsets, ones = np.split(np.frombuffer(arrays, "<i8"), cuts)
        self.ones_before = ones.reshape(self.width, n_blocks)

    def _bits(self, plane: int, block: int) -> np.ndarray:
        at = plane * self.ones_before.shape[1] + block
        if at not in self.held:
            if len(self.held) >= 4 * self.width:
                self.held.pop(next(iter(self.held)))
            self.handle.seek(self.begin + int(self.offsets[at]))
            packed = self.unpacker.decompress(self.handle.read(int(self.offsets[at + 1] - self.offsets[at])))
            self.held[at] = np.unpackbits(np.frombuffer(packed, np.uint8), count=min(BLOCK_BITS, self.n_ids - block * BLOCK_BITS))
        return self.held[at]

    def _rank(self, plane: int, at: int) -> int:
        """Ones in the first ``at`` bits of a plane."""
        block = min(at // BLOCK_BITS, self.ones_before.shape[1] - 1)
        return int(self.ones_before[plane, block]) + int(self._bits(plane, block)[:at - block * BLOCK_BITS].sum())

    def _select(self, plane: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """The places of the ones or zeros with the given ascending numbers, counted from 0."""
        ones = self.ones_before[plane]
        before = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        block = np.searchsorted(before, numbers, side="right") - 1
        return np.concatenate([numbers[:0]] + [
            number * BLOCK_BITS + np.flatnonzero(self._bits(plane, int(number)) == bit)[numbers[block == number] - before[number]]
            for number in np.unique(block)])

    def id_at(self, at: int) -> int:
        """The id at one place."""
        value = 0
        for plane in range(self.width):
            bit = int(self._bits(plane, at // BLOCK_BITS)[at % BLOCK_BITS])
            ones = self._rank(plane, at)
            value, at = 2 * value + bit, int(self.zeros[plane]) + ones if bit else at - ones
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of an id between two places lie after the last plane."""
        if token < 0 or token >> self.width:
            return 0, 0
        for plane in range(self.width):
            first, last = self._rank(plane, start), self._rank(plane, stop)
            if token >> (self.width - 1 - plane) & 1:
                start, stop = int(self.zeros[plane]) + first, int(self.zeros[plane]) + last
            else:
                start, stop = start - first, stop - last
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``stop``."""
        start, stop = self._range(token, start, self.n_ids if stop is None else stop)
        return stop - start

    def find(self, token: int) -> np.ndarray:
        """All places of an id, ascending."""
        places = np.arange(*self._range(token, 0, self.n_ids))
        for plane in range(self.width - 1, -1, -1):
            bit = token >> (self.width - 1 - plane) & 1
            places = self._select(plane, bit, places - int(self.zeros[plane]) * bit)
        return places

    def all_ids(self) -> np.ndarray:
        """Every id of the file in order, from one pass over the planes, the last first."""
        ids = np.zeros(self.n_ids, np.uint16 if self.width <= 16 else np.uint32)
        for plane in range(self.width - 1, -1, -1):
            ones = np.concatenate([self._bits(plane, block) for block in range(self.ones_before.shape[1])]) == 1
            dealt, zeros, ids = ids, int(self.zeros[plane]), np.empty_like(ids)
            ids[~ones], ids[ones] = dealt[:zeros], dealt[zeros:] | ids.dtype.type(1 << (self.width - 1 - plane))
        return ids


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI that all executors share."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


def _write(tokenizer_file: str, end_id: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, total, number = _encoder(tokenizer_file), [], 0, 0
        store, root = _store(folder)
        store.create_dir(root, recursive=True)

        def save() -> pa.RecordBatch:
            ids, doc_ids, counts = (np.concatenate(part) for part in zip(*held))
            # A name of its own for every attempt: what a lost task left behind is in no list of files.
            path = f"{folder}/{uuid.uuid4().hex}.ids"
            with store.open_output_stream(_store(path)[1]) as out:
                out.write(pack_ids(ids, doc_ids, np.cumsum(counts) - counts))
            return pa.record_batch({
                "task": pa.array([TaskContext.get().partitionId()]), "number": pa.array([number]), "path": pa.array([path]),
                "n_docs": pa.array([len(doc_ids)]), "n_ids": pa.array([len(ids)])})

        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                ids, counts = encoder.encode(part.column("text"))
                closed = np.full(len(ids) + len(counts), end_id, np.uint32)
                closed[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
                held.append((closed, part.column("id").to_numpy(), counts + 1))
                total += len(closed)
                if total >= FILE_IDS:
                    yield save()
                    held, total, number = [], 0, number + 1
        if held:
            yield save()
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every row's text, close it with ``end_id``, and write all ids as files in ascending order of the row ids.

    The files lie in a new folder below the session's checkpoint folder. Returns one row per file: path, start (ids
    in all files before it), n_ids and n_docs. Null texts count as empty and have the end id only. Row ids are
    longs and may repeat, in the order of their texts; rows without an id are left out. See
    :class:`TextEncoder` for the tokenizers that fit.
    """
    rows = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(1 + size // TASK_BYTES, "id").sortWithinPartitions("id", "text")
    folder = new_output_dir(docs.sparkSession, "token-files")
    files = materialize(ordered.mapInArrow(
        _write(tokenizer_file, end_id, folder), "task long, number long, path string, n_docs long, n_ids long"), "token-file-list")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("long").alias("start"), "n_ids", "n_docs")


def _dealt(files: DataFrame) -> DataFrame:
    """The list of files over about as many tasks as it has rows; adaptive execution would put a short list in one."""
    return files.repartition(max(1, min(files.count(), MOST_TASKS)), "path")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            store, name = _store(path)
            with store.open_input_file(name) as handle:
                file = TokenFile(handle)
                ids, ends = file.all_ids().astype("<u4"), np.append(file.doc_starts, file.n_ids)
            for at in range(0, len(file.doc_ids), 1000):
                some = slice(at, at + 1000)
                first, last = int(ends[at]), int(ends[min(at + 1000, len(file.doc_ids))])
                offsets = (ends[at:at + 1001] - first) * 4
                yield pa.record_batch({
                    "doc_id": pa.array(file.doc_ids[some]), "start": pa.array(file.doc_starts[some] + start),
                    "n_tokens": pa.array(np.diff(ends)[some]),
                    "ids": pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
                        None, pa.py_buffer(offsets), pa.py_buffer(ids[first:last])]).cast(pa.binary())})


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids before it), n_tokens, and ids as unsigned 32-bit integers."""
    return _dealt(files).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def find_token(files: DataFrame, token: int) -> DataFrame:
    """Every occurrence of an id in the listed files: doc_id and its place in the document, from 0.

    Only the blocks of bits on the way to the occurrences are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _store(path)
                with store.open_input_file(name) as handle:
                    file = TokenFile(handle)
                    places = file.find(token)
                doc = np.searchsorted(file.doc_starts, places, side="right") - 1
                yield pa.record_batch({"doc_id": pa.array(file.doc_ids[doc]), "place": pa.array(places - file.doc_starts[doc])})
    return _dealt(files).mapInArrow(run, "doc_id long, place long")


def encode_to_files(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as files, read them back, and return each document's place, length and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
