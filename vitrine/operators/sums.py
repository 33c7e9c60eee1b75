"""Sums of small matrices over all rows of a table, for models that are fitted on the
driver from gradients and curvatures."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_sums(data: DataFrame, columns: Sequence[str], shape: tuple[int, int], add: Callable[[list[np.ndarray], np.ndarray], None]) -> np.ndarray:
    """The sum over all rows of the matrix that ``add(arrays, total)`` adds up for a batch.

    ``arrays`` holds one numpy array for each of the ``columns``, which must not be null. Each
    task sums its own rows first; Spark adds up the tasks' matrix rows that aren't zero, so
    the driver sees one matrix of ``shape``, however many tasks there are."""
    height, width = shape
    names = [f"c{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add([c.to_numpy(zero_copy_only=False) for c in batch.columns], total)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, i]) for i in range(width))], names=["slot", *names])

    partial = data.select(*columns).mapInArrow(run, ", ".join(["slot bigint", *(f"{n} double" for n in names)]))
    found = partial.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    total = np.zeros(shape)
    total[found.column("slot").to_numpy()] = np.column_stack([found.column(n).to_numpy() for n in names])
    return total
