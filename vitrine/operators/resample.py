"""Confidence intervals by resampling, in one pass over the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from vitrine.operators.sums import matrix_sums

#: How often one row comes in a redraw of n from n: its probabilities add up to these limits.
_LIMITS = np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320)])
_ROWS_AT_ONCE = 2000


def redraws(keys: np.ndarray, n: int) -> np.ndarray:
    """How often each row comes in each of ``n`` redraws: Poisson counts that depend only on the
    row's 64-bit key, so they are the same wherever and however often the row is read."""
    x = keys.astype(np.uint64)[:, None] + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_LIMITS, (x ^ (x >> np.uint64(31))).astype(float) / 2.0**64)


def resampled_sums(rows: DataFrame, key: str, group: str, groups: int, values: list[str], n: int) -> np.ndarray:
    """The sums of ``values`` for each ``group`` (numbers from 0), over all rows (place 0) and over
    each of ``n`` redraws, as an array (group, 1 + redraw, value)."""

    def add(arrays: list[np.ndarray], total: np.ndarray) -> None:
        for start in range(0, len(arrays[0]), _ROWS_AT_ONCE):
            keys, numbers, *columns = (a[start : start + _ROWS_AT_ONCE] for a in arrays)
            times = np.column_stack([np.ones(len(keys)), redraws(keys, n)])
            table = np.column_stack(columns)
            for g in np.unique(numbers):
                own = numbers == g
                total[int(g) * (n + 1) :][: n + 1] += times[own].T @ table[own]

    return matrix_sums(rows, [key, group, *values], (groups * (n + 1), len(values)), add).reshape(groups, n + 1, len(values))
