"""What the corpus operators share: Python work on Arrow batches, stored
intermediate tables and cutting pieces out of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.session import run_dir

#: Rows that one step of Python work holds as Python objects at a time.
ROWS_AT_ONCE = 500


def _values(column: pa.Array) -> list:
    """The rows of a column as Python values; lists of numbers by way of numpy, which is
    many times faster, null lists as empty ones."""
    if not pa.types.is_list(column.type) or not pa.types.is_integer(column.type.value_type):
        return column.to_pylist()
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    return [part.tolist() for part in np.split(numbers, np.cumsum(sizes)[:-1])] if len(sizes) else []


def add_columns(rows: DataFrame, inputs: Sequence[str], added: str, task: Callable[[], Callable]) -> DataFrame:
    """``rows`` with the columns of the DDL text ``added``, computed in Python tasks.

    ``task()`` runs once per task and returns a function from one list per input
    column to one list per added column. A column of ``rows`` that has the name of
    an added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in rows.schema.fields if f.name not in new.names]
    kinds = to_arrow_schema(new).types
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = task()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                made = work(*(_values(batch.column(c)) for c in inputs))
                columns = [batch.column(n) for n in names] + [pa.array(v, t) for v, t in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *new.names])

    return rows.mapInArrow(run, StructType([*kept, *new.fields]))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet under the shared checkpoint folder and read back,
    so that later steps neither recompute them nor depend on living executors."""
    path = os.path.join(run_dir(rows.sparkSession, "corpus"), name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it
    inside another lambda."""
    return F.transform(F.array(value), use)[0]


def text_key(text: str = "text") -> Column:
    """A hash that tells apart rows which repeat a document id with another text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def without_pieces(docs: DataFrame, cuts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the code-point ranges of ``cuts`` (key, ``_text_key``, ``start``,
    ``end``) cut out of ``text``, and the number of code points removed in
    ``removed_chars``. Ranges may overlap; texts without ranges stay as they are."""
    ranges = cuts.groupBy(F.col(key).alias("_key"), F.col("_text_key").alias("_cut_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts")
    )
    joined = docs.join(ranges, docs[key].eqNullSafe(ranges["_key"]) & (text_key(text) == ranges["_cut_key"]), "left")

    def task():
        def work(texts, cut_lists):
            new, removed = [], []
            for whole, cut_list in zip(texts, cut_lists, strict=True):
                if not cut_list:
                    new.append(whole)
                    removed.append(0)
                    continue
                parts, at = [], 0
                for cut in cut_list:
                    if cut["start"] > at:
                        parts.append(whole[at : cut["start"]])
                    at = max(at, cut["end"])
                parts.append(whole[at:])
                new.append("".join(parts))
                removed.append(len(whole) - len(new[-1]))
            return new, removed

        return work

    cut = add_columns(joined.drop("_key", "_cut_key"), [text, "_cuts"], "_new_text string, removed_chars bigint", task)
    return cut.select(*[F.col("_new_text").alias(c) if c == text else F.col(c) for c in docs.columns if c != "removed_chars"], "removed_chars")
