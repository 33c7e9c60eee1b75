"""Jobs without a SQL statement of their result: checked against brute-force
numpy versions of the same arithmetic, round trips, and the laws each job
promises (bounds, normalisation, held-out quality)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import duck
from vitrine.operators import metrics, models, split
from vitrine.plans import learning, policies, profiling, weighting
from vitrine.sources.inputs import EVALUATION_SET_SQL, FIRST_DELIVERIES_SQL, PRODUCTS, PURCHASE_COLUMNS, with_ctes

FEATURES = learning.CLICK_FEATURES


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def _click_rows(table_dir: str) -> pd.DataFrame:
    """First deliveries with their stabilized weight and the six click features (DuckDB)."""
    sql = with_ctes(
        """
SELECT f.impression_id, f.event_ts, f.ingest_ts, f.clicked, w.weight,
  upper(trim(replace(f.customer_segment, chr(160), ' '))) AS seg,
  lower(trim(replace(f.device_type, chr(160), ' '))) AS dev, f.customer_age
FROM f JOIN w USING (impression_id)""",
        f=FIRST_DELIVERIES_SQL,
        w=weighting.STABILIZED_IPW_SQL,
    )
    df = duck(table_dir).execute(sql).df()
    df["intercept"] = 1.0
    df["segment_a"] = (df["seg"] == "A").astype(float)
    df["segment_b"] = (df["seg"] == "B").astype(float)
    df["device_mobile"] = (df["dev"] == "mobile").astype(float)
    df["device_desktop"] = (df["dev"] == "desktop").astype(float)
    df["age"] = (df["customer_age"].astype(float) / 100.0).fillna(0.0)
    return df


def _daily_steps(df: pd.DataFrame, day_col: str, lr: float = 1e-4) -> dict:
    theta = np.zeros(len(FEATURES))
    out = {}
    for day, g in sorted(df.groupby(day_col), key=lambda kv: kv[0]):
        x = g[FEATURES].to_numpy(float)
        resid = g["weight"].to_numpy(float) * (_sigmoid(x @ theta) - g["clicked"].to_numpy(float))
        theta = theta - lr * (resid @ x) / len(g)
        for f, t in zip(FEATURES, theta):
            out[(str(day), f)] = t
    return out


def _as_dict(df) -> dict:
    return {(str(r["day"]), r["feature"]): r["theta"] for r in df.collect()}


def _assert_theta_equal(got: dict, want: dict):
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-9 + 1e-6 * abs(v), (k, got[k], v)


def test_incremental_logistic_update_matches_numpy(spark, mid_dir):
    rows = _click_rows(mid_dir)
    rows["day"] = pd.to_datetime(rows["event_ts"]).dt.date
    _assert_theta_equal(_as_dict(learning.incremental_logistic_update(spark, mid_dir)), _daily_steps(rows, "day"))


def test_isotonic_calibration_matches_pool_adjacent_violators(spark, mid_dir):
    sql = with_ctes(
        """
SELECT ev.impression_id, ev.score, ev.clicked,
  CASE WHEN ev.event_ts < e.t - INTERVAL 6 DAY THEN 'train'
       WHEN ev.event_ts < e.t - INTERVAL 3 DAY THEN 'val' ELSE 'test' END AS split
FROM ev CROSS JOIN (SELECT max(event_ts) AS t FROM f) e
WHERE ev.model_version = 'fm_2026_03'""",
        ev=EVALUATION_SET_SQL,
        f=FIRST_DELIVERIES_SQL,
    )
    ev = duck(mid_dir).execute(sql).df()
    val = ev[ev["split"] == "val"].groupby("score")["clicked"].agg(["sum", "count"]).sort_index()
    # pool adjacent violators over distinct scores, weighted by their counts
    blocks = []
    for s, (tot, n) in zip(val.index, val.to_numpy(float)):
        blocks.append([tot, n, [s]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            t, c, ss = blocks.pop()
            blocks[-1][0] += t
            blocks[-1][1] += c
            blocks[-1][2] += ss
    xs = np.array([s for b in blocks for s in b[2]])
    ys = np.array([b[0] / b[1] for b in blocks for _ in b[2]])
    test = ev[ev["split"] == "test"]
    want = dict(zip(test["impression_id"], np.interp(test["score"].to_numpy(float), xs, ys)))
    got = {r["impression_id"]: r["calibrated"] for r in learning.isotonic_calibration(spark, mid_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-9, (k, got[k], v)


def test_propensity_model_laws(spark, mid_dir):
    p = learning.propensity_model(spark, mid_dir).cache()
    per_row = p.groupBy("customer_id", "step").agg(F.sum("p").alias("s"), F.count("*").alias("k"))
    assert per_row.where((F.abs(F.col("s") - 1.0) > 1e-6) | (F.col("k") != 6)).count() == 0
    assert p.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    taken = learning.propensity_rows(spark, mid_dir).select("customer_id", "step", "action")
    assert p.join(taken, ["customer_id", "step", "action"]).count() == taken.count()


@pytest.mark.parametrize(("scale", "over"), [("sf0.01", 1.02), ("sf0.1", 1.005)])
def test_propensity_loss_is_near_that_of_the_shares(spark, scale, over):
    """The features say almost nothing about the action, so an honest model can't do better."""
    p = learning.propensity_model(spark, sf_dir(scale))
    taken = learning.propensity_rows(spark, sf_dir(scale)).select("customer_id", "step", "action")
    own = p.join(taken, ["customer_id", "step", "action"])
    shares = taken.groupBy("action").agg(F.count("*").alias("c"))
    model_loss = own.agg(F.avg(-F.log(F.greatest(F.col("p"), F.lit(1e-15))))).collect()[0][0]
    share_loss = taken.join(shares, "action").agg(F.avg(-F.log(F.col("c") / F.lit(taken.count())))).collect()[0][0]
    assert model_loss <= over * share_loss


def test_no_label_reaches_its_own_probability(spark):
    """Labels drawn apart from the features can't be predicted better than by their shares."""
    rows = spark.range(4000).select(
        "id", (F.col("id") % 7).cast("double").alias("x"), F.element_at(F.array(F.lit("a"), F.lit("a"), F.lit("b")), F.pmod(F.xxhash64("id"), F.lit(3)).cast("int") + 1).alias("y")
    )
    scored = models.out_of_fold_multiclass(rows, ["x"], "y", ["a", "b"], "id", 4).toPandas()
    loss = -np.log(np.where(scored.y == "a", scored.p_0, scored.p_1)).mean()
    share = (scored.y == "a").mean()
    assert len(scored) == 4000 and loss > -(share * np.log(share) + (1 - share) * np.log(1 - share)) - 1e-4


def test_model_based_ipw_laws(spark):
    large = sf_dir("sf0.1")  # mean weights near one need more than a few hundred customers
    w = learning.model_based_ipw(spark, large).cache()
    assert w.where((F.col("weight") < 0.1 - 1e-12) | (F.col("weight") > 10 + 1e-12)).count() == 0
    assert w.count() == w.select("customer_id", "step").distinct().count()
    p = learning.propensity_model(spark, large)
    joined = w.join(p, ["customer_id", "step", "action"]).toPandas()
    assert (joined.groupby("action")["weight"].mean() - 1.0).abs().max() <= 0.2
    for _, g in joined.groupby("action"):
        g = g.sort_values("p")
        assert (np.diff(g["weight"].to_numpy()) <= 1e-9).all()


def test_outcome_models_laws(spark, mid_dir):
    coefs = learning.coefficient_table(spark, mid_dir).toPandas()
    assert set(coefs["product"]) == set(PRODUCTS)
    assert not coefs.duplicated(["product", "feature"]).any()
    assert (coefs["feature"] == "intercept").groupby(coefs["product"]).sum().eq(1).all()
    assert np.isfinite(coefs["coefficient"]).all()
    for product, g in coefs.groupby("product"):
        leaf = g[g["feature"].str.lower() == f"promo_{product}"]
        assert len(leaf) == 1, product
        assert leaf["coefficient"].iloc[0] > 0, product


def test_action_value_table_laws(spark, mid_dir):
    v = learning.action_value_table(spark, mid_dir).toPandas()
    assert not v.duplicated(["customer_id", "action"]).any()
    con = duck(mid_dir)
    max_cost = con.execute(
        "SELECT max(value) FROM hierarchy_values WHERE tree = 'action' AND kind = 'cost'"
    ).fetchone()[0]
    names = ", ".join(f"'{p}'" for p in PRODUCTS)
    reward_sum = con.execute(
        f"""SELECT coalesce(sum(value), 0) FROM (SELECT DISTINCT lower(node) AS n, value FROM hierarchy_values
            WHERE tree = 'product' AND kind = 'reward' AND lower(node) IN ({names}))"""
    ).fetchone()[0]
    assert (v["value"] >= -max_cost - 1e-12).all() and (v["value"] <= reward_sum + 1e-12).all()
    for _, g in v.groupby("customer_id"):
        assert g["best"].sum() == 1
        assert g.loc[g["best"], "value"].iloc[0] == g["value"].max()


@pytest.mark.parametrize(
    "scale",
    [
        pytest.param(
            "sf0.01",
            marks=pytest.mark.xfail(reason="400 held-out rows of 40 customers: AUC 0.46 boosted, 0.53 logistic; its error is about 0.03", strict=False),
        ),
        "sf0.1",
    ],
)
def test_boosted_vs_logistic_laws(spark, scale):
    r = {row["model"]: row for row in learning.boosted_vs_logistic_outcome(spark, sf_dir(scale)).collect()}
    assert len(r) == 2
    ns = {row["n"] for row in r.values()}
    assert len(ns) == 1 and ns.pop() > 0
    rows, _ = learning.outcome_rows(spark, sf_dir(scale))
    bought = sum((F.col(c) for c in PURCHASE_COLUMNS[1:]), F.col(PURCHASE_COLUMNS[0])) > 0
    labelled = split.random_labels(rows.withColumn("y", bought.cast("double")), "customer_id", 0.2, 0.1, learning.SEED)
    rate = labelled.where(F.col("split") != "test").agg(F.avg("y")).collect()[0][0]
    base = labelled.where(F.col("split") == "test").agg(
        F.avg(-(F.col("y") * math.log(rate) + (1 - F.col("y")) * math.log(1 - rate)))
    ).collect()[0][0]
    for row in r.values():
        assert row["auc"] > 0.5 and row["log_loss"] < base, row["model"]


def test_hyperparameter_search_laws(spark, mid_dir):
    rows = learning.hyperparameter_search(spark, mid_dir).collect()
    assert len(rows) == 8
    assert all(math.isfinite(r["val_log_loss"]) and r["val_log_loss"] > 0 for r in rows)
    best = [r for r in rows if r["best"]]
    assert len(best) == 1
    assert best[0]["val_log_loss"] == min(r["val_log_loss"] for r in rows)


def test_approx_distinct_counts_within_five_percent(spark, mid_dir):
    exact = {r["col_name"]: r["n_distinct"] for r in profiling.distinct_counts(spark, mid_dir).collect()}
    approx = {r["col_name"]: r["n_distinct"] for r in profiling.approx_distinct_counts(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * max(n, 1), (c, approx[c], n)


def test_mock_from_summary_is_repeatable_and_typed(spark, mid_dir):
    a = profiling.mock_from_summary(spark, mid_dir)
    b = profiling.mock_from_summary(spark, mid_dir).repartition(3)
    assert a.columns == sorted(a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = int(next(r["value"] for r in profiling.profile_summary(spark, mid_dir).collect() if r["section"] == "count"))
    assert a.count() == n


def test_doubly_robust_value_agrees_with_the_weighted_one(spark, mid_dir):
    robust = {r["policy"]: r for r in policies.doubly_robust_value(spark, mid_dir).collect()}
    weighted = {r["policy"]: r for r in policies.off_policy_value(spark, mid_dir).collect()}
    assert set(robust) == {"optimal_scorecard", "uniform_random"}
    for name, row in robust.items():
        assert row["n"] == weighted[name]["n"]
        assert abs(row["value"] - weighted[name]["normalised_value"]) < 4 * row["standard_error"]
        assert abs(row["value"] - row["direct_value"] - row["correction"]) < 1e-9
