"""Words and word windows of whole texts, found and hashed for many documents at a time.

A word is a run of characters other than space and the ASCII controls 9 to 13. Arrow hands
over the UTF-8 bytes of a batch as one buffer, so all documents of a chunk are cut into
words with a few numpy passes and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 4096

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can serve as a key."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_KEPT = _powers(_BASE, CHUNK_BYTES + 1), _powers(_INVERSE, CHUNK_BYTES + 1)


@dataclass
class Chunk:
    """The bytes of consecutive texts; text i lies between edges[i] and edges[i + 1]."""

    data: np.ndarray
    edges: np.ndarray

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.data) + 1
        powers, inverse = _KEPT if n <= len(_KEPT[0]) else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * powers[: n - 1], dtype=np.uint64, out=sums[1:])
        return sums, inverse

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges, equal for equal bytes wherever they stand."""
        sums, inverse = self._sums
        return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    def words(self, outside: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word; ``outside`` marks the bytes between words."""
        inside = ~outside[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.edges[1:] > self.edges[:-1]
        first[self.edges[:-1][filled]] = inside[self.edges[:-1][filled]]
        last[self.edges[1:][filled] - 1] = inside[self.edges[1:][filled] - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return start, end, np.searchsorted(self.edges, start, side="right") - 1


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    edges = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    edges = edges[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), edges


def chunks(*columns: pa.Array, lower: bool = False) -> Iterator[tuple[Chunk, ...]]:
    """Cut text columns of equal length into chunks of the same rows; null counts as empty.

    A chunk holds up to CHUNK_BYTES and CHUNK_ROWS, or one text that is longer.
    """
    if not len(columns[0]):
        return
    buffers = [_buffers(c) for c in columns]
    total = sum(edges - edges[0] for _, edges in buffers)
    lo = 0
    while lo < len(columns[0]):
        hi = int(np.searchsorted(total, total[lo] + CHUNK_BYTES, side="right")) - 1
        hi = min(max(hi, lo + 1), lo + CHUNK_ROWS)
        out = []
        for data, edges in buffers:
            part = data[edges[lo] : edges[hi]]
            out.append(Chunk(_LOWER[part] if lower else part, edges[lo : hi + 1] - edges[lo]))
        yield tuple(out)
        lo = hi


def windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``width`` words from each word on, and whether they all lie in its text.

    Where the text ends earlier, the hash covers the words that are left.
    """
    out, whole = hashes.copy(), np.zeros(len(hashes), bool)
    for j in range(1, width):
        same = owner[j:] == owner[:-j]
        out *= np.uint64(_BASE)
        out[:-j][same] += hashes[j:][same]
    n = max(0, len(hashes) - width + 1)
    whole[:n] = owner[width - 1 :] == owner[:n]
    return mix(out), whole
