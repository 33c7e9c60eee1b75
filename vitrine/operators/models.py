"""Models on Spark ML and on DataFrame aggregates.

* ``fit_logistic`` / ``linear_logit``: weighted logistic regression whose
  coefficients are applied back as a native expression (no model transform
  is needed to score hypothetical rows).
* ``out_of_fold_multiclass``: k-fold multinomial propensities, every row scored
  by a model that did not see its fold, then isotonic calibration per class.
* ``fm_fit`` / ``fm_parameter_rows``: factorization machine on one-hot fields,
  exported in the (field, id, w, v) parameter layout.
* ``daily_gradient_steps``: sequential gradient steps, one aggregation per day,
  with the parameters stored per day so a stopped run resumes.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import FMClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.exprs import row_sum, sigmoid
from vitrine.functions.rand import uniform
from vitrine.session import checkpointed
from vitrine.sources import store


#: The penalty of the fits that calibrate class probabilities: with little signal they should
#: come out near the overall shares.
CALIBRATION_PENALTY = 0.5


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(
        df.select("*", *[F.col(c).cast("double").alias(f"_x_{c}") for c in cols]).drop(*cols).select(
            *[F.col(c) for c in df.columns if c not in cols], *[F.col(f"_x_{c}").alias(c) for c in cols]
        )
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, weight: str | None = None, reg: float = 1e-3, max_iter: int = 100
):
    """Weighted binomial logistic regression on named columns; returns the model."""
    data = assemble(df, features).withColumn("_label", F.col(label).cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="_label", regParam=reg, elasticNetParam=0.0, maxIter=max_iter)
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(data)


def coefficients(model, features: Sequence[str]) -> dict[str, float]:
    """{'intercept': b, feature: coefficient, ...} of a binomial logistic model."""
    out = {"intercept": float(model.intercept)}
    out.update({f: float(c) for f, c in zip(features, model.coefficients.toArray())})
    return out


def linear_logit(coefs: dict[str, float], value=None) -> Column:
    """intercept + sum(coef * column) as an expression; ``value(name)`` overrides
    where a column comes from (e.g. hypothetical indicators)."""
    value = value or (lambda name: F.col(name))
    terms = [F.lit(coefs["intercept"])] + [F.lit(c) * value(f) for f, c in coefs.items() if f != "intercept"]
    return row_sum(terms, null_as_zero=False)


def fold_of(key: str, k: int, seed: int) -> Column:
    return F.floor(uniform(f"{seed}:fold", key) * F.lit(k)).cast("int")


def out_of_fold_multiclass(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: Sequence[str],
    fold_key: str,
    k: int = 3,
    seed: int = 0,
    floor: float = 1e-4,
) -> DataFrame:
    """Add ``p_{i}`` (per class) to every row: multinomial logistic probabilities,
    calibrated by a second logistic fit on their logarithms, limited below by ``floor``
    and renormalised to sum to one.

    Of the ``k`` folds, one is scored, the next one calibrates and the others train, in
    turn, so no row's label takes part in its own score."""
    if k < 3:
        raise ValueError("at least 3 folds are needed: to train, to calibrate and to score")
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    data = assemble(df, features).withColumn("_label", index[F.col(label)]).withColumn("_fold", fold_of(fold_key, k, seed))
    n = len(classes)
    logs = [f"_log{i}" for i in range(n)]
    probability = vector_to_array("probability")
    parts = []
    for fold in range(k):
        held = [fold, (fold + 1) % k]
        known = F.col("_label").isNotNull()
        lr = LogisticRegression(featuresCol="features", labelCol="_label", family="multinomial", regParam=0.05, maxIter=100)
        model = lr.fit(data.where(known & ~F.col("_fold").isin(held)))
        scored = model.transform(data.where(F.col("_fold").isin(held))).select(
            *df.columns, "_label", "_fold", *[F.log(F.greatest(F.coalesce(F.get(probability, i), F.lit(0.0)), F.lit(floor))).alias(c) for i, c in enumerate(logs)]
        )
        scored = assemble(checkpointed(scored), logs)
        calibration = lr.copy({lr.regParam: CALIBRATION_PENALTY}).fit(scored.where(known & (F.col("_fold") == held[1])))
        parts.append(calibration.transform(scored.where(F.col("_fold") == fold)).select(*df.columns, probability.alias("_p")))
    floored = [F.greatest(F.lit(floor), F.coalesce(F.get("_p", i), F.lit(0.0))) for i in range(n)]
    total = row_sum(floored)
    return reduce(DataFrame.unionByName, parts).select(*df.columns, *[(floored[i] / total).alias(f"p_{i}") for i in range(n)])


def fm_pipeline_fit(df: DataFrame, fields: Sequence[str], label: str, factor_size: int, step_size: float, reg_param: float, max_iter: int = 60, seed: int = 0, numeric: Sequence[str] = ()):
    """Fit one-hot encoding of ``code_{field}`` columns and an FMClassifier; ``numeric``
    fields enter as their ``x_{field}``.

    Null or unseen codes map to an all-zero block (the 'keep' bucket is dropped),
    so such a field contributes nothing, as in the parameter-table scorer."""
    stages = []
    for f in fields:
        stages.append(StringIndexer(inputCol=f"_s_{f}", outputCol=f"_i_{f}", handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"_i_{f}", outputCol=f"_o_{f}", dropLast=True))
    stages.append(VectorAssembler(inputCols=[*[f"_o_{f}" for f in fields], *[f"x_{f}" for f in numeric]], outputCol="features"))
    stages.append(
        FMClassifier(
            featuresCol="features",
            labelCol="_label",
            factorSize=factor_size,
            stepSize=step_size,
            regParam=reg_param,
            maxIter=max_iter,
            initStd=0.01,
            solver="adamW",
            seed=seed,
        )
    )
    data = fm_inputs(df, fields, label)
    return Pipeline(stages=stages).fit(data)


def fm_inputs(df: DataFrame, fields: Sequence[str], label: str | None) -> DataFrame:
    cols = [F.col(f"code_{f}").cast("string").alias(f"_s_{f}") for f in fields]
    out = df.select("*", *cols)
    if label:
        out = out.withColumn("_label", F.col(label).cast("double"))
    return out


def fm_parameter_rows(spark: SparkSession, model, fields: Sequence[str], model_version: str, numeric: Sequence[str] = ()) -> DataFrame:
    """The fitted FM as (field, id, w, v, model_version) rows plus the bias row."""
    indexers = [s for s in model.stages if s.__class__.__name__ == "StringIndexerModel"]
    fm = model.stages[-1]
    linear = fm.linear.toArray()
    factors = fm.factors.toArray()
    rows = [("bias", 0, float(fm.intercept), [], model_version)]
    offset = 0
    for f, ix in zip(fields, indexers):
        labels = ix.labelsArray[0]
        for j, lab in enumerate(labels):
            rows.append((f, int(lab), float(linear[offset + j]), [float(x) for x in factors[offset + j]], model_version))
        offset += len(labels)
    for j, f in enumerate(numeric, offset):
        rows.append((f, 0, float(linear[j]), [float(x) for x in factors[j]], model_version))
    return spark.createDataFrame(rows, "field string, id bigint, w double, v array<double>, model_version string")


def gradient_days(
    spark: SparkSession,
    data: DataFrame,
    days: Sequence[str],
    features: Sequence[str],
    label: str,
    weight: str,
    theta_dir: str,
    learning_rate: float = 1e-4,
    open_days: Sequence[str] = (),
) -> list[tuple[str, str, float]]:
    """Apply one weighted gradient step per day of ``data`` (column ``day``) in the
    given order, resuming from theta files stored in ``theta_dir``; return the
    (day, feature, theta) history. Days in ``open_days`` may still receive rows:
    their theta is returned but not stored."""
    features = list(features)
    stored = {n[4:-5]: n for n in store.list_names(spark, theta_dir) if n.startswith("day=") and n.endswith(".json")}
    theta = {f: 0.0 for f in features}
    history = []
    for d in days:
        if d in stored:
            theta = store.read_json(spark, os.path.join(theta_dir, stored[d]))
        else:
            margin = row_sum([F.lit(theta[f]) * F.col(f) for f in features], null_as_zero=False)
            resid = F.col(weight) * (sigmoid(margin) - F.col(label).cast("double"))
            g = data.where(F.col("day") == d).agg(
                F.count("*").alias("_n"), *[F.sum(resid * F.col(f)).alias(f) for f in features]
            ).collect()[0]
            n = g["_n"] or 1
            theta = {f: theta[f] - learning_rate * float(g[f] or 0.0) / n for f in features}
            if d not in open_days:
                store.write_json(spark, os.path.join(theta_dir, f"day={d}.json"), theta)
        history += [(d, f, float(theta[f])) for f in features]
    return history


def history_frame(spark: SparkSession, history) -> DataFrame:
    return spark.createDataFrame(list(history), "day string, feature string, theta double").select(
        F.col("day").cast("date").alias("day"), "feature", "theta"
    )


def daily_gradient_steps(
    spark: SparkSession,
    rows: DataFrame,
    day_col: str,
    features: Sequence[str],
    label: str,
    weight: str,
    work_dir: str,
    learning_rate: float = 1e-4,
) -> DataFrame:
    """theta <- theta - lr * sum(w * (sigmoid(x.theta) - y) * x) / n_d for each day
    in ascending order, starting from zero.

    theta after each day is stored as ``work_dir/theta/day=D.json``; a rerun on the same
    ``work_dir`` continues with the first day that has none, and leaves the days before it
    as they are. The rows of the open days are written partitioned by day, so each step
    reads one partition."""
    theta_dir = os.path.join(work_dir, "theta")
    done = [n[4:-5] for n in store.list_names(spark, theta_dir) if n.startswith("day=") and n.endswith(".json")]
    fresh = rows.select(F.col(day_col).cast("string").alias("day"), *features, label, weight)
    data_path = os.path.join(work_dir, f"rows-{uuid.uuid4().hex[:8]}")
    fresh.where(F.col("day") > max(done, default="")).write.partitionBy("day").parquet(data_path)
    data = spark.read.schema(fresh.schema).parquet(data_path)
    days = sorted([*done, *(r["day"] for r in data.select("day").distinct().collect())])
    return history_frame(spark, gradient_days(spark, data, days, features, label, weight, theta_dir, learning_rate))
