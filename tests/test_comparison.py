"""Intervals, propensity comparison, reach sketches, vector search and generated tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vitrine.operators.resample import redraws
from vitrine.plans import campaign, comparison, generated, histories, retrieval
from vitrine.plans.base import evaluation, firsts
from vitrine.sources.inputs import ELIGIBILITY_COLUMNS


def plain_metrics(score, clicked):
    order = np.argsort(score, kind="stable")
    _, place, times = np.unique(score[order], return_inverse=True, return_counts=True)
    ranks = (np.cumsum(times) - (times - 1) / 2)[place]
    pos = clicked[order] == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    p = np.clip(score, 1e-7, 1 - 1e-7)
    return {"auc": auc, "log_loss": -(clicked * np.log(p) + (1 - clicked) * np.log(1 - p)).mean()}


def test_intervals_match_a_plain_bootstrap(spark, mid_dir):
    wide = evaluation(spark, mid_dir).groupBy("impression_id", "clicked").pivot("model_version").agg(F.first("score")).dropna().toPandas()
    versions = sorted(c for c in wide.columns if c.startswith("fm_"))
    rng, draws = np.random.default_rng(4), {v: [] for v in versions}
    for _ in range(600):
        some = wide.iloc[rng.integers(0, len(wide), len(wide))]
        for v in versions:
            draws[v].append(plain_metrics(some[v].to_numpy(), some.clicked.to_numpy()))
    rows = comparison.model_version_comparison(spark, mid_dir).collect()
    assert len(rows) == 2 * len(versions)
    for r in rows:
        own = np.array([d[r["metric"]] for d in draws[r["model_version"]]])
        base = np.array([d[r["metric"]] for d in draws[versions[0]]])
        value = {v: plain_metrics(wide[v].to_numpy(), wide.clicked.to_numpy())[r["metric"]] for v in versions}
        assert r["n"] == len(wide) and r["value"] == pytest.approx(value[r["model_version"]], abs=1e-9)
        assert r["difference"] == pytest.approx(value[r["model_version"]] - value[versions[0]], abs=1e-9)
        for low, high, drawn in ((r["low"], r["high"], own), (r["difference_low"], r["difference_high"], own - base)):
            wanted = np.quantile(drawn, [0.025, 0.975])
            assert np.abs(np.array([low, high]) - wanted).max() <= 0.2 * (wanted[1] - wanted[0]) + 1e-12


def test_redraws_are_repeatable_poisson_counts():
    keys = np.arange(-5000, 5000)
    times = redraws(keys, 50)
    assert (times == redraws(keys[::-1], 50)[::-1]).all()
    assert abs(times.mean() - 1) < 0.01 and abs(times.var() - 1) < 0.02
    assert abs(np.corrcoef(times.T)[np.triu_indices(50, 1)]).max() < 0.06


def test_propensity_models_are_compared(spark):
    rows = {r["model"]: r for r in comparison.propensity_comparison(spark, sf_dir("sf0.1")).collect()}
    assert rows.keys() == {"shares", "linear", "boosted"} and len({r["n"] for r in rows.values()}) == 1
    assert rows["boosted"]["log_loss"] <= 1.005 * rows["shares"]["log_loss"]
    assert all(0 < r["effective_n"] <= r["n"] for r in rows.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_from_daily_summaries(spark, folder):
    table_dir = sf_dir(folder)
    shown = firsts(spark, table_dir).join(spark.read.parquet(f"{table_dir}/banners.parquet").select("banner_id", "banner_group"), "banner_id")
    log = shown.select(F.to_date("event_ts").alias("day"), "banner_group", "customer_id", "customer_age").toPandas()
    found = histories.banner_group_reach(spark, table_dir).toPandas()
    assert not found.duplicated(["day", "period_days", "banner_group"]).any()
    wanted = 0
    for day in sorted(log.day.unique())[::11]:
        for length in histories.PERIODS:
            period = log[(log.day <= day) & (log.day > day - np.timedelta64(length, "D"))]
            for group, rows in period.groupby("banner_group"):
                r = found[(found.day == day) & (found.period_days == length) & (found.banner_group == group)].iloc[0]
                wanted += 1
                assert r.shown == len(rows) and abs(r.reach - rows.customer_id.nunique()) <= 0.05 * rows.customer_id.nunique()
                ages = rows.customer_age.dropna()
                assert math.isnan(r.median_age) if ages.empty else min((ages <= r.median_age).mean(), (ages >= r.median_age).mean()) >= 0.48
    assert wanted > 50


def test_vector_search_is_exact_and_skips_short_vectors():
    rng = np.random.default_rng(2)
    items = rng.normal(size=(5000, 8)) * rng.lognormal(0, 1, (5000, 1))
    items[10], ids = items[11], rng.permutation(5000)
    order = np.lexsort((ids, -np.linalg.norm(items, axis=1)))
    items, ids = items[order], ids[order]
    vectors = np.concatenate([rng.normal(size=(200, 8)), np.zeros((1, 8))])
    named, scores, computed = retrieval.largest_products(vectors, items, ids, 5)
    every = vectors @ items.T
    wanted = np.lexsort((np.broadcast_to(ids, every.shape), -every.round(12)), axis=1)[:, :5]
    assert (named == ids[wanted]).all() and np.allclose(scores, np.take_along_axis(every, wanted, 1))
    assert computed < 0.7 * every.size


def test_generated_click_log(spark, mid_dir):
    log = generated.click_log_generator(spark, mid_dir).toPandas()
    n = len(log)
    customers = spark.read.parquet(f"{mid_dir}/customer_profiles.parquet").select("customer_id").distinct().count()
    assert n == 100 * customers and sorted(log.event_key) == list(range(n))
    drawn = {"customer_id": customers, "banner_id": 100, "product_id": 10, "customer_age": 47}
    numbers = log.assign(event_date=(log.event_date - log.event_date.min()).map(lambda d: d.days))
    assert str(log.event_date.min()) == "2025-07-01" and numbers.event_date.max() == 13
    for name, size in (drawn | {"event_date": 14}).items():
        first = 18 if name == "customer_age" else 0
        assert abs(numbers[name].mean() - first - (size - 1) / 2) < 4 * math.sqrt((size**2 - 1) / 12 / n), name
    apart = np.corrcoef(numbers[[*drawn, "event_date"]].T)[np.triu_indices(5, 1)]
    assert abs(apart).max() < 4 / math.sqrt(n)
    for often in (False, True):
        for popular in (False, True):
            own = log[((log.customer_id % 5 == 0) == often) & ((log.banner_id < 10) == popular)]
            chance = 0.05 + 0.1 * often + 0.1 * popular
            assert abs(own.clicked.mean() - chance) < 4 * math.sqrt(chance * (1 - chance) / len(own))


def test_generated_customers(spark, mid_dir):
    people = campaign.customer_generator(spark, mid_dir).toPandas()
    again = campaign.customer_generator(spark, mid_dir).repartition(3).toPandas()
    assert people.sort_values("customer_key").to_numpy().tolist() == again.sort_values("customer_key").to_numpy().tolist()
    n = len(people)
    for c in ELIGIBILITY_COLUMNS:
        share = campaign.steps(spark, mid_dir).agg(F.avg(c)).first()[0]
        assert abs(people[c].mean() - share) < 4 * math.sqrt(share * (1 - share) / n) + 1e-9
    assert set(people.customer_type) == {"type_A", "type_B", "type_C"} and abs(people.income.mean()) < 4 / math.sqrt(n)
