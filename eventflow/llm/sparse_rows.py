"""Sparse matrices stored by rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Products summed at once; a product of any size takes memory for these and its result.
TERMS = 1 << 22


def _merged(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each one's values."""
    if len(keys) == 0:
        return keys, values.astype(np.int64)
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
    new = _firsts(keys)
    return keys[new], np.add.reduceat(values, new, dtype=np.int64)


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key of a rising, non-empty array begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def row_starts(rows: np.ndarray, height: int) -> np.ndarray:
    """Where each of ``height`` rows begins among rising row numbers, and the end of the last one."""
    return np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=height))])


@dataclass
class SparseRows:
    """Row ``i`` has ``values[starts[i]:starts[i + 1]]`` in the columns of the same places; columns rise within a row."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def count(cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> SparseRows:
        """How often each pair of a row and a column occurs."""
        keys = rows.astype(np.int64) * width + columns
        if len(keys) == 0:
            return cls.of_keys(keys, keys, height, width)
        if (keys[1:] < keys[:-1]).any():
            keys.sort()
        new = _firsts(keys)
        return cls.of_keys(keys[new], np.diff(new, append=len(keys)), height, width)

    @classmethod
    def of_keys(cls, keys: np.ndarray, values: np.ndarray, height: int, width: int) -> SparseRows:
        """From rising keys ``row * width + column``."""
        rows = keys // width
        return cls(row_starts(rows, height), keys - rows * width, values, width)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row of each stored value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: SparseRows) -> SparseRows:
        """The matrix product. Each row is the sum of the rows of ``other`` that its columns name."""
        lengths = np.diff(other.starts)[self.columns]
        terms = np.concatenate([[0], np.cumsum(lengths)])[self.starts]
        height, row, parts = len(self.starts) - 1, 0, []
        while row < height:
            stop = max(row + 1, int(np.searchsorted(terms, terms[row] + TERMS, "right")) - 1)
            own = slice(self.starts[row], self.starts[stop])
            n, at, values = lengths[own], other.starts[self.columns[own]], self.values[own]
            bases = np.repeat(np.arange(row, stop) * other.width, np.diff(self.starts[row : stop + 1]))
            # Where each value meets exactly one other, all are in place already.
            if (n != 1).any():
                at = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
                bases, values = np.repeat(bases, n), np.repeat(values, n)
            parts.append(_merged(bases + other.columns[at], values * other.values[at]))
            row = stop
        keys, values = (np.concatenate(part) for part in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2
        return self.of_keys(keys, values, height, other.width)
