"""Sparse matrices in compressed rows, as far as alignment needs them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Csr(NamedTuple):
    """Row ``i`` holds ``values`` at the columns ``columns``, both from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        """Each entry's row."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def summed(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> Csr:
    """The matrix of these entries; those at one place are added up."""
    places, at = np.unique(rows * shape[1] + columns, return_inverse=True)
    sums = np.zeros(len(places), np.int64)
    np.add.at(sums, at, values)
    return Csr(np.searchsorted(places, np.arange(shape[0] + 1) * shape[1]), places % shape[1], sums)


def product(a: Csr, b: Csr, width: int) -> Csr:
    """a · b by rows: every entry of a row of ``a`` adds that multiple of a row of ``b``, which has
    ``width`` columns, to the row's sum."""
    sizes = np.diff(b.starts)[a.columns]
    ends = np.cumsum(sizes)
    source = np.repeat(b.starts[a.columns] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    return summed(np.repeat(a.rows(), sizes), b.columns[source], np.repeat(a.values, sizes) * b.values[source], (len(a.starts) - 1, width))
