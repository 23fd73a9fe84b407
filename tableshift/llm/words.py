"""Words and word shingles of Arrow text columns, as 64-bit hashes in numpy.

A word is a run of characters other than ASCII punctuation, blanks and control
characters, in lower case, so case and punctuation never separate two copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Text bytes handled at once: bounds the memory of a Python worker, whatever the batch holds.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, or more."""
    if len(_TABLES.get(base, ())) < n:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        _TABLES[base] = np.cumprod(out, dtype=np.uint64)
    return _TABLES[base]


class PartHasher:
    """Hashes of any parts of some bytes, in constant time each."""

    def __init__(self, data: np.ndarray):
        self.inverses = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_BASE, len(data) + 1)[:len(data)], out=self.sums[1:])

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each start and end."""
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of every part of ``length`` bytes."""
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self.inverses[:count])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about ``SLICE_BYTES`` (one text
    at least), each with the row it starts at."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(column)] if len(column) else [0]
    for start, end in zip(cuts, cuts[1:]):
        yield int(start), column.slice(int(start), int(end - start))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a non-null text column end to end, and each text's start
    (one more entry gives the end of the last)."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Hashes of the words of several texts; text i has ``hashes[first[i]:first[i + 1]]``."""
    hashes: np.ndarray
    first: np.ndarray


def hash_words(column: pa.Array) -> Words:
    """The words of every text of a column (a null text has none)."""
    spaced = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(column, "")), "", " ")
    data, offsets = text_bytes(spaced)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    hashes = PartHasher(data).parts(starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every ``n`` consecutive words, by the first one's position."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    total = hashes[:size].copy()
    for i in range(1, n):
        total *= np.uint64(_BASE)
        total += hashes[i:i + size]
    return mixed(total)
