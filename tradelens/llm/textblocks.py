"""Words, lines and hashes of whole texts as numpy arrays.

An Arrow column is cut into blocks of half a megabyte of UTF-8 bytes (a longer
text is a block of its own), so memory follows the block and not the batch.
Words are maximal runs of bytes outside a separator table; every word and line
gets a 64-bit hash from one running sum over the block. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000

#: ASCII white space: tab to carriage return, and the blank.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Everything but ASCII letters, ASCII digits and the bytes of other scripts.
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    source = np.arange(256, dtype=np.uint64)
    if fold:
        source[65:91] += np.uint64(32)
    return mix(source + np.uint64(0x5851F42D4C957F2D))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64; the table at most doubles the longest text seen."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def span_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of ``values``, from one running sum of a polynomial."""
    size = len(values)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, size + 1)[:size], out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, size + 1)[starts])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of flagged positions; none crosses a bound."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    filled = np.flatnonzero(np.diff(bounds) > 0)
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


@dataclass
class Spans:
    """Word or line spans of a block: byte positions, owning text and hash."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


@dataclass
class TextBlock:
    """Consecutive texts ``first`` to ``first + count`` of a column."""

    first: int
    count: int
    data: np.ndarray
    bounds: np.ndarray

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes of each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def per_span(self, flags: np.ndarray, spans: Spans) -> np.ndarray:
        """Number of flagged bytes of each span."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[spans.ends] - total[spans.starts]

    def words(self, separators: np.ndarray = WHITE_SPACE, fold: bool = False) -> Spans:
        """Words of every text; with ``fold``, ASCII case does not change the hash."""
        starts, ends = runs(~separators[self.data], self.bounds)
        return self.spans(starts, ends, fold)

    def lines(self) -> Spans:
        """Pieces of every text between line feeds, empty ones too."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, self.bounds[1:]]), kind="stable")
        doc = np.repeat(np.arange(self.count), self.per_doc(self.data == 10) + 1)
        return self.spans(starts, ends, False, doc)

    def spans(self, starts: np.ndarray, ends: np.ndarray, fold: bool, doc: np.ndarray | None = None) -> Spans:
        """Hash the given byte ranges, none of which crosses a text's end."""
        value = span_hash(_byte_values(fold)[self.data], starts, ends)
        if doc is None:
            doc = np.searchsorted(self.bounds, starts, side="right") - 1
        return Spans(starts, ends, doc, value)


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``most`` bytes, whole texts each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        own = bounds[first:last + 1]
        yield TextBlock(first, last - first, content[own[0]:own[-1]], own - own[0])
        first = last


def word_windows(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + words.hash[k:k + n]
    first = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    return first, mix(value[first])


def repeated(doc: np.ndarray, value: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Flag values that occur more than once in their text; or only the later ones."""
    key = mix(value + mix(doc.astype(np.uint64)))
    order = np.argsort(key, kind="stable" if later_only else None)
    same = key[order][1:] == key[order][:-1]
    flags = np.zeros(len(key), bool)
    flags[order[1:][same]] = True
    if not later_only:
        flags[order[:-1][same]] = True
    return flags
