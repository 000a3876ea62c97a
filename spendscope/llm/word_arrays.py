"""Whole Arrow text columns as NumPy arrays of words.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. A column is worked on in slices of bounded size, so neither a batch of
many texts nor one very long text makes large temporary arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Odd, so that it has an inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (splitmix64's finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``limit`` bytes or are one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def byte_slices(data: np.ndarray, in_word: np.ndarray = ~IS_SPACE) -> Iterator[np.ndarray]:
    """Cut one text's bytes into runs of about ``SLICE_BYTES`` that never part a word; ``in_word`` tells its bytes."""
    at = 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        while stop < len(data) and in_word[data[stop]]:
            ends = np.flatnonzero(~in_word[data[stop:stop + SLICE_BYTES]])
            stop = stop + int(ends[0]) if len(ends) else min(stop + SLICE_BYTES, len(data))
        yield data[at:stop]
        at = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words start and end; a word never spans two texts."""
    word = ~IS_SPACE[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each text the index of its first word (plus the end)."""
    hashes, counts, at = [], [], 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        if stop < len(data):  # end the slice after white space, so that no word is cut
            gaps = np.flatnonzero(IS_SPACE[data[at:stop]])
            while not len(gaps) and stop < len(data):
                step = IS_SPACE[data[stop:stop + SLICE_BYTES]]
                gaps = np.flatnonzero(step) + (stop - at)
                stop = min(stop + SLICE_BYTES, len(data))
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
        part = data[at:stop]
        inside = np.clip(offsets - at, 0, len(part))
        starts, ends = word_bounds(part, inside)
        up, down = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        counts.append(np.searchsorted(starts, inside))
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.sum(counts, axis=0)
