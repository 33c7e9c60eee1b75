"""Which model is better: click models with intervals for their difference, and ways to
estimate propensities."""

from __future__ import annotations

import os
import warnings
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import clip, log_loss_term, row_sum
from vitrine.operators import metrics, models
from vitrine.operators.resample import resampled_sums
from vitrine.plans.base import SEED, evaluation, steps
from vitrine.plans.learning import PROPENSITY_FEATURES, propensity_probabilities, propensity_rows
from vitrine.session import checkpointed, run_dir
from vitrine.sources.inputs import ACTIONS, ELIGIBILITY_COLUMNS
from vitrine.sources.tables import collect_bounded

REDRAWS = 500


def _with_places(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``: the share of the rows with the other label that a row is on the
    right side of, ties counting one half. The means over both labels equal the AUC."""
    at = metrics.thresholds(rows, ["model_version"])
    negatives, own, above = F.col("total_n") - F.col("total_pos"), F.col("n") - F.col("pos"), F.col("cum_n") - F.col("cum_pos")
    over = (negatives - above + own / 2) / F.nullif(negatives, F.lit(0))
    under = (F.col("cum_pos") - F.col("pos") / 2) / F.nullif(F.col("total_pos"), F.lit(0))
    places = at.select("model_version", "score", over.alias("_over"), under.alias("_under"))
    place = F.coalesce(F.when(F.col("clicked") == 1, F.col("_over")).otherwise(F.col("_under")), F.lit(0.0))
    return rows.join(places, ["model_version", "score"]).withColumn("place", place)


def model_version_comparison(spark: SparkSession, table_dir: str, redraws: int = REDRAWS) -> DataFrame:
    """AUC and log loss of each model version on the impressions that all have scored, and their
    difference from the first version, with 95% intervals from redrawn impressions.

    In a redraw the AUC follows from the mean places of clicked and other rows, the places
    being those among all rows; that is right up to terms of the order 1 / n."""
    schema = "metric string, model_version string, n bigint, value double, low double, high double, difference double, difference_low double, difference_high double"
    rows = evaluation(spark, table_dir).select("model_version", "impression_id", "score", "clicked")
    versions = sorted(r["model_version"] for r in collect_bounded(rows.select("model_version").distinct(), 1000, "the list of model versions"))
    if not versions:
        return spark.createDataFrame([], schema)
    scored_by = F.count("*").over(Window.partitionBy("impression_id"))
    common = checkpointed(rows.withColumn("_by", scored_by).where(F.col("_by") == len(versions)).drop("_by"))
    number = F.array_position(F.array(*map(F.lit, versions)), F.col("model_version")) - 1
    clicked = F.col("clicked").cast("double")
    ready = _with_places(common).select(
        F.xxhash64(F.lit("redraw"), "impression_id").alias("key"), number.alias("version"),
        F.lit(1.0).alias("n"), log_loss_term(F.col("score"), F.col("clicked")).alias("loss"), clicked.alias("pos"),
        (clicked * F.col("place")).alias("pos_place"), ((1 - clicked) * F.col("place")).alias("neg_place"),
    )
    sums = resampled_sums(ready, "key", "version", len(versions), ["n", "loss", "pos", "pos_place", "neg_place"], redraws)
    n, loss, pos, pos_place, neg_place = np.moveaxis(sums, 2, 0)
    if not n[0, 0]:
        return spark.createDataFrame([], schema)
    with np.errstate(invalid="ignore", divide="ignore"):
        over, under = pos_place / pos, neg_place / (n - pos)
        found = {"auc": over + under - over[:, :1], "log_loss": loss / n}
    out = []
    for name, values in found.items():
        values = np.where(np.isfinite(values), values, np.nan)
        for v, version in enumerate(versions):
            row = [name, version, int(n[0, 0])]
            for x in (values[v], values[v] - values[0]):
                with warnings.catch_warnings():
                    warnings.simplefilter("ignore")  # no redraw counts if there is one label only
                    bounds = np.nanquantile(x[1:], [0.025, 0.975])
                row += [None if np.isnan(y) else float(y) for y in (x[0], *bounds)]
            out.append(tuple(row))
    return spark.createDataFrame(out, schema)


EARLIER = tuple(f"earlier_{a.lower()}" for a in ACTIONS)
FOLDS = 3


def boosted_propensities(rows: DataFrame, features: list[str], seed: int = SEED, fits_at_once: int = 6) -> DataFrame:
    """``customer_id``, ``step`` and ``p_{i}`` for each action by boosted trees, one set of trees for each
    action against the others, and a calibration of all of them together.

    Of three folds of customers one trains, one calibrates and one is scored, in turn."""
    label = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action")) - 1
    data = models.assemble(rows, features).select("customer_id", "step", "features", label.cast("double").alias("_label"))
    data = checkpointed(data.withColumn("_fold", models.fold_of("customer_id", FOLDS, seed)))
    raw = [f"_raw{i}" for i in range(len(ACTIONS))]

    def trees(task: tuple[int, int]):
        fold, action = task
        own = data.where(F.col("_fold") == fold).withColumn("_is", (F.col("_label") == action).cast("double"))
        if own.select("_is").distinct().count() < 2:
            return None  # nothing to tell apart
        return GBTClassifier(featuresCol="features", labelCol="_is", maxIter=8, maxDepth=3, stepSize=0.2, minInstancesPerNode=20, seed=seed).fit(own)

    tasks = [(fold, action) for fold in range(FOLDS) for action in range(len(ACTIONS))]
    with ThreadPoolExecutor(fits_at_once) as pool:
        fitted = dict(zip(tasks, pool.map(trees, tasks), strict=True))
    parts = []
    for fold in range(FOLDS):
        held = data.where(F.col("_fold") != fold)
        for action, name in enumerate(raw):
            model = fitted[fold, action]
            if model is None:
                held = held.withColumn(name, F.lit(0.0))
            else:
                model.setRawPredictionCol("_r").setProbabilityCol("_q").setPredictionCol("_y")
                held = model.transform(held).withColumn(name, F.get(vector_to_array("_r"), 1)).drop("_r", "_q", "_y")
        held = checkpointed(models.assemble(held.drop("features"), raw))
        calibrating = LogisticRegression(featuresCol="features", labelCol="_label", family="multinomial", regParam=models.CALIBRATION_PENALTY)
        known = held.where(F.col("_fold") == (fold + 1) % FOLDS)
        scored = calibrating.fit(known).transform(held.where(F.col("_fold") == (fold + 2) % FOLDS))
        p = vector_to_array("probability")
        parts.append(scored.select("customer_id", "step", *[F.coalesce(F.get(p, i), F.lit(0.0)).alias(f"p_{i}") for i in range(len(ACTIONS))]))
    return reduce(DataFrame.unionByName, parts)


def propensity_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log loss and effective sample size of the inverse propensity weights under the plain
    action shares, the linear propensity model and boosted trees."""
    logged = steps(spark, table_dir).select("customer_id", "step", "action", *ELIGIBILITY_COLUMNS)
    allowed = reduce(lambda a, b: a | b, [(F.col("action") == a) & (F.col(e) == 1) for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS, strict=True)])
    before = Window.partitionBy("customer_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    counted = logged.select("*", *[F.coalesce(F.sum((F.col("action") == a).cast("int")).over(before), F.lit(0)).alias(c) for a, c in zip(ACTIONS, EARLIER, strict=True)])
    people = propensity_rows(spark, table_dir).drop("action")
    rows = checkpointed(counted.where(allowed).join(people, ["customer_id", "step"]))

    totals = {r["action"]: r["count"] for r in rows.groupBy("action").count().collect()}
    n = max(1, sum(totals.values()))
    shares = [F.lit(totals.get(a, 0) / n) for a in ACTIONS]
    linear = propensity_probabilities(spark, table_dir).groupBy("customer_id", "step").agg(
        *[F.max(F.when(F.col("action") == a, F.col("p"))).alias(f"p_{i}") for i, a in enumerate(ACTIONS)]
    )
    path = os.path.join(run_dir(spark, "boosted_propensities"), "probabilities")
    if totals:
        boosted_propensities(rows, [*PROPENSITY_FEATURES, *ELIGIBILITY_COLUMNS, *EARLIER]).write.parquet(path)
    boosted = spark.read.parquet(path) if totals else linear.limit(0)
    own = rows.select("customer_id", "step", "action", *ELIGIBILITY_COLUMNS)
    every = [own.select("*", *[s.alias(f"p_{i}") for i, s in enumerate(shares)]), own.join(linear, ["customer_id", "step"]), own.join(boosted, ["customer_id", "step"])]
    reports = []
    for name, scored in zip(("shares", "linear", "boosted"), every, strict=True):
        open_p = [F.col(f"p_{i}") * F.col(e) for i, e in enumerate(ELIGIBILITY_COLUMNS)]
        p = F.coalesce(*[F.when(F.col("action") == a, open_p[i]) for i, a in enumerate(ACTIONS)]) / row_sum(open_p)
        share = F.coalesce(*[F.when(F.col("action") == a, shares[i]) for i, a in enumerate(ACTIONS)])
        weighed = scored.select(p.alias("p"), clip(share / (p + 1e-8), 0.1, 10.0).alias("w"))
        reports.append(
            weighed.agg(
                F.count("*").alias("n"), F.avg(-F.log(F.greatest(F.col("p"), F.lit(1e-7)))).alias("log_loss"),
                (F.sum("w") ** 2 / F.sum(F.col("w") ** 2)).alias("effective_n"),
            ).select(F.lit(name).alias("model"), "n", "log_loss", "effective_n")
        )
    return reduce(DataFrame.unionByName, reports)
