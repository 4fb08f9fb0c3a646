"""Sparse matrices as compressed rows, and their products row by row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several stretches, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def sums_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


class Rows(NamedTuple):
    """Row ``i`` has ``values`` in ``columns``, both from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, height: int, width: int, values: np.ndarray | None = None) -> Rows:
        """Entries at the same place are added up; each counts one without ``values``."""
        values = np.ones(len(rows), np.int64) if values is None else values
        places, values = sums_by_key(rows * width + columns, values)
        return Rows(np.searchsorted(places, np.arange(height + 1) * width), places % max(width, 1), values, width)

    def row_of(self) -> np.ndarray:
        """For each entry, its row."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def transposed(self) -> Rows:
        return Rows.of(self.columns, self.row_of(), self.width, len(self.bounds) - 1, self.values)

    def times(self, other: Rows) -> Rows:
        """Gustavson's product: each row is the sum of the rows of ``other`` that its entries select."""
        lengths = np.diff(other.bounds)[self.columns]
        taken = stretches(other.bounds[self.columns], lengths)
        values = np.repeat(self.values, lengths) * other.values[taken]
        rows = np.repeat(self.row_of(), lengths)
        return Rows.of(rows, other.columns[taken], len(self.bounds) - 1, other.width, values)
