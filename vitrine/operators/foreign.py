"""Batch scoring with a model trained outside Spark.

The model arrives as opaque bytes (a pickled object with
``predict(pandas.DataFrame) -> array``). The bytes are broadcast once; each
task unpickles the model once and scores Arrow batches with ``mapInPandas``.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def score_with_artifact(df: DataFrame, artifact: bytes, inputs: Sequence[str], key: str, out_col: str = "score") -> DataFrame:
    """(key, out_col) for every row of ``df``, scored by the pickled model."""
    spark = df.sparkSession
    shipped = spark.sparkContext.broadcast(artifact)
    cols = [key] + list(inputs)
    key_type = dict(df.dtypes)[key]

    def run(batches):
        model = pickle.loads(shipped.value)
        for pdf in batches:
            yield pd.DataFrame({key: pdf[key], out_col: np.asarray(model.predict(pdf[list(inputs)]), dtype="float64")})

    return df.select(*cols).mapInPandas(run, schema=f"{key} {key_type}, {out_col} double")


class ParameterTableFM:
    """A numpy factorization machine over per-field lookup tables, as an
    externally trained model would be shipped: plain arrays, no Spark."""

    def __init__(self, bias: float, tables: dict[str, dict[int, tuple[float, list[float]]]], factors: int):
        self.bias = float(bias)
        self.factors = int(factors)
        self.tables = {
            f: (
                np.array(sorted(t), dtype="int64"),
                np.array([t[i][0] for i in sorted(t)], dtype="float64"),
                np.array([(list(t[i][1]) + [0.0] * factors)[:factors] for i in sorted(t)], dtype="float64").reshape(
                    len(t), factors
                ),
            )
            for f, t in tables.items()
        }

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        n = len(pdf)
        linear = np.full(n, self.bias)
        total = np.zeros((n, self.factors))
        squares = np.zeros(n)
        for f, (ids, w, v) in self.tables.items():
            codes = pdf[f"code_{f}"]
            known = codes.notna().to_numpy()
            vals = codes.fillna(-1).astype("int64").to_numpy()
            pos = np.searchsorted(ids, vals)
            pos = np.clip(pos, 0, max(len(ids) - 1, 0))
            hit = known & (len(ids) > 0) & (ids[pos] == vals) if len(ids) else np.zeros(n, dtype=bool)
            linear += np.where(hit, w[pos], 0.0)
            vv = np.where(hit[:, None], v[pos], 0.0)
            total += vv
            squares += (vv * vv).sum(axis=1)
        logit = linear + 0.5 * ((total * total).sum(axis=1) - squares)
        return 1.0 / (1.0 + np.exp(-logit))
