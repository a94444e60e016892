"""Hashes of all words of many texts at once.

A word is a run of ASCII letters and digits and of characters beyond ASCII; case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19          # hashing takes about 40 times as much
ROW_BYTES = 1 << 12            # what a row weighs beside its text
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that weigh about ``CHUNK_BYTES``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes + ROW_BYTES, dtype=np.int64) // CHUNK_BYTES
    cuts = np.flatnonzero(np.diff(runs)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset of each text with the end behind them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, in order, and for each text the number of words before it."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    where = np.flatnonzero(inside)
    starts = np.flatnonzero(begins[where])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(where)))
    place = np.arange(len(where)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _FACTOR))
    hashes = np.add.reduceat((data[where] + np.uint64(1)) * powers[place], starts)
    return mix(hashes), np.searchsorted(where[starts], offsets)
