"""Vectorised words, windows and hashes over Arrow string columns.

Python tasks work on blocks of about a megabyte of UTF-8 text, each block
holding whole documents.  A block's hash state is a prefix sum, so the hash of
any byte span costs two lookups, whatever its length:

    hash(start, stop) = (sum[stop] - sum[start]) * step ** -start   (mod 2**64)

Memory is bounded by the block size, or by the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)

#: A random odd code for each byte value, and the same with A-Z read as a-z.
CODES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = CODES.copy()
FOLDED_CODES[65:91] = CODES[97:123]

#: ASCII white space: space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return table(STEP), table(STEP_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole documents.

    Yields the first row, the row after the last, the block's bytes, and where
    each document starts in them (with the block's length at the end).  NULL
    reads as an empty text.
    """
    if pa.types.is_dictionary(texts.type):
        texts = texts.dictionary_decode()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class SpanHasher:
    """Hashes of byte spans of one block."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = CODES):
        size = max(2 * BLOCK_BYTES, 1 << (len(data) + 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[: len(data)], out=self.sums[1:])

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every ``width`` bytes in a row, across documents too."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


@dataclass
class Words:
    """The words of a block in text order: byte spans, document row and hash."""

    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE, codes: np.ndarray = CODES) -> Words:
    """Split each document of a block at ``separators``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    stop = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, stop, row, SpanHasher(data, codes).spans(start, stop))


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document row of every ``size`` words in a row of one document."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(STEP) + hashes[k : k + count]
    whole = row[:count] == row[size - 1 :]
    return mix(total[whole]), row[:count][whole]


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number of entries (or sum of weights) of each of ``count`` rows."""
    return np.bincount(rows, weights, minlength=count)


def character_ngrams(
    data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...], buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document row of every run of n characters, for each n of ``sizes``.

    A character starts at every byte that doesn't continue a UTF-8 sequence.
    ``buckets`` is a power of two.
    """
    start = np.flatnonzero((data & 0xC0) != 0x80)
    row = (np.searchsorted(offsets, start, side="right") - 1).astype(np.int32)
    start = np.append(start, len(data))
    hasher = SpanHasher(data)
    found, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for size in sizes:
        count = len(row) - size + 1
        if count > 0:
            whole = row[:count] == row[size - 1 :]
            hashes = hasher.spans(start[:count][whole], start[size:][whole])
            found.append((hashes & np.uint64(buckets - 1)).astype(np.int64))
            rows.append(row[:count][whole])
    return np.concatenate(found), np.concatenate(rows)
