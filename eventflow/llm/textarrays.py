"""Words of many texts as numpy arrays, straight from an Arrow column's bytes.

The operators that look at every word of a corpus work on Arrow batches. A
batch is cut into slices of whole texts of about ``SLICE_BYTES``, so memory
stays bounded (by that size, or the longest single text), and each slice is
split into words and hashed with a few array operations, never word by word.

A word is a maximal run of characters other than space and the ASCII controls
09 to 0D. Those bytes never occur inside a multi-byte UTF-8 character, so
splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 16

IS_GAP = np.zeros(256, bool)
IS_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_random = np.random.default_rng(20240131)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_WINDOW_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, length: int) -> np.ndarray:
    """``base ** 0 .. length - 1`` modulo 2**64, kept for the next call."""
    known = _powers[base]
    while len(known) < length:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    _powers[base] = known
    return known[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """Consecutive whole texts of one Arrow batch.

    ``rows`` is the slice of batch rows; text ``i`` of them is
    ``data[offsets[i]:offsets[i + 1]]``.
    """

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes flagged in ``flags`` each text has."""
        return counts_between(np.flatnonzero(flags), self.offsets)

    def spans(self, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs between gap bytes, broken at text borders."""
        inside = ~gaps
        before, after = np.ones(len(gaps), bool), np.ones(len(gaps), bool)
        before[1:] = gaps[:-1]
        after[:-1] = gaps[1:]
        starts, ends = self.offsets[:-1], self.offsets[1:]
        filled = starts < ends
        before[starts[filled]] = True
        after[ends[filled] - 1] = True
        return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """64-bit hashes of byte spans; ``lower`` folds A-Z into a-z."""
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[self.data]
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(_BASE, len(codes)), out=total[1:])
        return mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(codes) + 1)[starts])


@dataclass
class Words:
    """All words of some texts: hashes in reading order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def counts_between(positions: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie between consecutive borders."""
    return np.diff(np.searchsorted(positions, borders))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Slices of whole texts from a string column; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        last = min(last, len(column))
        own = offsets[row : last + 1]
        yield Texts(slice(row, last), data[own[0] : own[-1]], own - own[0])
        row = last


def words_of(texts: Texts, lower: bool) -> Words:
    """The words of every text of a slice."""
    starts, ends = texts.spans(IS_GAP[texts.data])
    return Words(texts.hashes(starts, ends, lower), np.searchsorted(starts, texts.offsets), starts, ends)


def windows(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash for each position, of the items at ``position + offset`` for each offset.

    Windows may reach over a text's border; callers leave those out.
    """
    n = max(0, len(hashes) - max(offsets))
    total = np.zeros((n, *hashes.shape[1:]), np.uint64)
    for factor, offset in zip(_WINDOW_FACTORS, offsets, strict=False):
        total += hashes[offset : offset + n] * factor
    return mix(total)


def whole_windows(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose window of ``width`` items stays inside one text, and each text's first of them."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    positions = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
    return positions, begins
