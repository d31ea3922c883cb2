"""Word, line and shingle hashes of whole Arrow batches of texts.

A batch's texts lie end to end in one UTF-8 buffer.  These helpers find and
hash every word, line or run of words in it with a few NumPy passes, so no
Python code runs per word.  Words are runs of anything but space, tab, LF,
VT, FF and CR; those bytes never occur inside a longer UTF-8 character.

Hashes are 64-bit.  A piece's hash depends on its own bytes only, so equal
pieces of different documents and batches have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
WORD = ~SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(chars: str) -> np.ndarray:
    """A look-up table that marks the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(chars.encode("ascii"))] = True
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, BLOCK_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.table = np.cumprod(steps, dtype=np.uint64)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Words:
    """Words of a block: hash, document index and byte range of each."""

    hash: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


class TextBlock:
    """Consecutive texts: ``data`` holds their bytes, text ``i`` being
    ``data[offsets[i]:offsets[i + 1]]``; ``first`` is the index of the first
    one in its batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        return between(mask, self.offsets[:-1], self.offsets[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte range."""
        if self._sums is None:
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * _UP.upto(len(self.data))
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(terms, out=self._sums[1:])
        down = _DOWN.upto(len(self.data) + 1)
        return mix((self._sums[end] - self._sums[start]) * down[start])

    def words(self, inside: np.ndarray = WORD) -> Words:
        """Maximal runs of the bytes that ``inside`` marks."""
        start, end = self._runs(inside[self.data])
        doc = np.searchsorted(self.offsets, start, side="right") - 1
        return Words(self.hashes(start, end), doc, start, end)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every line with a word; lines end
        at LF or where the text ends."""
        breaks = np.flatnonzero(self.data == 10)
        start = np.union1d(self.offsets[:-1], breaks + 1)
        start = start[start < len(self.data)]
        doc = np.searchsorted(self.offsets, start, side="right") - 1
        # A text may start where the one before ends, so its own end counts.
        end = np.append(breaks, len(self.data))[np.searchsorted(breaks, start)]
        end = np.minimum(end, self.offsets[doc + 1])
        full = between(~SPACE[self.data], start, end) > 0
        return start[full], end[full], doc[full]

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes that stay within one text."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1


def between(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many marks lie in each range."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total[end] - total[start]


def text_blocks(column: pa.Array, lower: bool = False) -> Iterator[TextBlock]:
    """The texts of an Arrow string column in blocks; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, index, values = column.buffers()
    offsets = np.frombuffer(index, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        stop = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, at + 1), len(column))
        part = data[offsets[at]:offsets[stop]]
        yield TextBlock(LOWER[part] if lower else part, offsets[at:stop + 1] - offsets[at], at)
        at = stop


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)


def long_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """As ``shingles``, in time that does not depend on ``size``."""
    n = max(len(hashes) - size + 1, 0)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _UP.upto(len(hashes)), out=sums[1:])
    return mix((sums[size:size + n] - sums[:n]) * _DOWN.upto(len(hashes) + 1)[:n])


def within_text(doc: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` consecutive words stay within one text."""
    n = max(len(doc) - size + 1, 0)
    return doc[:n] == doc[size - 1:size - 1 + n]


def repeats(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pieces with a key each: which have an equal piece in their text,
    and how many of each text's pieces equal an earlier one (by text index,
    as long as the largest index needs)."""
    own = keys ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found, np.bincount(doc[order[1:][same]], minlength=1)
