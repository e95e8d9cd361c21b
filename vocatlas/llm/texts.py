"""Texts of an Arrow batch as flat byte arrays, and the words in them, for array arithmetic.

Spark hands a task its rows as Arrow batches.  The functions here view their
text column as one array of UTF-8 bytes with the offsets of the texts, so that
a block of documents is processed by a few array operations and no Python
loop over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets between texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows holding about ``block_bytes`` of text, or one longer text, with their bytes and offsets."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
        first = begin = 0
        while first < batch.num_rows:
            last = max(int(np.searchsorted(ends, begin + block_bytes, "right")), first + 1)
            yield batch.slice(first, last - first), *flatten(texts.slice(first, last - first))
            first, begin = last, ends[last - 1]
        del batch, texts
        pa.default_memory_pool().release_unused()  # two workers share an executor's memory with Spark


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on every other."""
    codes = codes ^ (codes >> np.uint64(30))
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def find_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every maximal run of non-separator bytes, and the index of the first word of each text.

    A word never crosses the border between two texts.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separator[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    ends_here = ~inside[1:]
    ends_here[borders[borders > 0] - 1] = True
    ends = np.flatnonzero(ends_here & inside[:-1]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit code of each word; equal words have equal codes in every task.

    Every place in a word has a factor of its own.  With powers of one number instead, some pairs of
    long words would have equal codes whatever that number is.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()))
    place -= np.repeat(first, lengths)
    values = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * _STEP)[place]
    place += np.repeat(starts, lengths)
    values *= _BYTE_CODES[data[place]]
    return mix(np.add.reduceat(values, first))
