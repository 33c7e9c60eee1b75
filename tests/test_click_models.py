"""Click models fitted in passes: gradients, laws of the daily and weekly models, and the replay."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vitrine.functions.exprs import log_loss_term
from vitrine.operators import factorization
from vitrine.plans import campaign, click_models, replay
from vitrine.plans.base import firsts

FIELDS = ["banner_id", "product_id"]


def invented_rows(spark, n=400):
    rng = np.random.default_rng(3)
    rows = [(int(b), int(p) if p else None, float(x), int(y)) for b, p, x, y in zip(rng.integers(0, 9, n), rng.integers(0, 4, n), rng.normal(size=n), rng.random(n) < 0.3)]
    table = spark.createDataFrame(rows, "code_banner_id bigint, code_product_id bigint, x_age double, clicked int")
    return factorization.ready_rows(table, FIELDS, "clicked").repartition(3)


def test_gradients_are_slopes_of_the_loss(spark):
    from dataclasses import replace

    data = invented_rows(spark)
    machine = factorization.first_fit(data, FIELDS, ["age"])
    machine = replace(machine, value=np.random.default_rng(1).normal(0, 0.5, machine.value.shape))
    slope, bend, _, _ = factorization.pass_sums(data, machine)
    for at in [(0, 0, 0), (0, 2, 0), (0, 3, 4), (0, 12, 1), (0, machine.value.shape[1] - 1, 2)]:
        losses = []
        for step in (1e-4, -1e-4):
            value = machine.value.copy()
            value[at] += step
            losses.append(factorization.pass_sums(data, replace(machine, value=value))[2][0])
        assert abs((losses[0] - losses[1]) / 2e-4 - slope[at]) < 1e-3 * max(1, abs(slope[at])), at
    assert (bend >= 0).all() and not slope[0, 0, 1:].any()


def test_rows_alike_are_learned_as_one(spark):
    rows = invented_rows(spark).withColumns({"x_age": F.round("x_age"), "part": F.col("code_banner_id") % 2})
    machine = factorization.first_fit(rows, FIELDS, ["age"])
    known = factorization.tallied(rows, machine.inputs, {"all": "true", "odd": "part = 1"}).cache()
    assert known.count() < rows.count()
    both = factorization.pass_sums(known, machine, [factorization.tally("all")], factorization.tally("odd"))
    for got, wanted in zip(both[:3], factorization.pass_sums(rows, machine)[:3], strict=True):
        assert np.allclose(got, wanted)
    odd = rows.where("part = 1")
    assert np.isclose(both[3][0], factorization.pass_sums(odd, machine)[2][0] / odd.count())


def test_settings_learn_in_the_same_passes(spark):
    data = invented_rows(spark)
    machine = factorization.first_fit(data, FIELDS, ["age"], models=3).unfitted((4, 8, 8))
    train = ("_label", "_weight")
    learned = factorization.descend(data, machine, train, (0.05, 0.05, 0.01), (0.0, 0.0, 0.01), passes=10)
    before, after = (factorization.pass_sums(data, m)[2] for m in (machine, learned))
    assert (after < before).all() and after[1] < after[2]
    assert not learned.value[0, :, 5:].any() and learned.value[1, 1:, 5:].all()


def test_a_week_is_scored_without_its_own_rows(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/impressions.parquet")
    first = log.agg(F.min("event_ts")).first()[0].replace(hour=0, minute=0, second=0, microsecond=0)
    turned = log.withColumn("clicked", F.when(F.col("event_ts") >= first + dt.timedelta(days=21), 1 - F.col("clicked")).otherwise(F.col("clicked")))
    turned.write.parquet(str(tmp_path / "impressions.parquet"))
    scores = click_models.weekly_retrain_scores(spark, small_dir).toPandas()
    others = click_models.weekly_retrain_scores(spark, str(tmp_path)).toPandas()
    both = scores.merge(others, on="impression_id")
    early = (both.week_start_x - first.date()).map(lambda d: d.days) <= 21
    assert len(both) == len(scores) and early.any() and not early.all()
    assert np.abs(both.score_x - both.score_y)[early].max() < 1e-9 < np.abs(both.score_x - both.score_y)[~early].max()
    assert both.score_x.between(0, 1, inclusive="neither").all() and both.single_score_x.between(0, 1, inclusive="neither").all()


def test_weekly_scores_beat_the_click_rate_of_their_window(spark):
    large = sf_dir("sf0.1")
    scores = click_models.weekly_retrain_scores(spark, large).select("impression_id", "week_start", "score")
    log = firsts(spark, large).select("impression_id", "clicked", F.to_date("event_ts").alias("day")).cache()
    weeks = scores.select("week_start").distinct()
    rates = weeks.join(log, (F.col("day") < F.col("week_start")) & (F.col("day") >= F.date_sub("week_start", 90))).groupBy("week_start").agg(F.avg("clicked").alias("rate"))
    loss = scores.join(log, "impression_id").join(rates, "week_start").agg(
        F.avg(log_loss_term(F.col("score"), F.col("clicked"))).alias("model"), F.avg(log_loss_term(F.col("rate"), F.col("clicked"))).alias("rate")
    ).first()
    assert loss["model"] < loss["rate"]


def test_placements(spark):
    large = sf_dir("sf0.1")
    found = click_models.placement_choice(spark, large).cache()
    banners = spark.read.parquet(f"{large}/banners.parquet")
    options = banners.select("banner_size").distinct().count() * banners.where("position is not null").select("position").distinct().count()
    assert found.count() == banners.where("retired_at is null").count() * 3 * options
    best = found.groupBy("banner_id", "segment").agg(F.sum(F.col("best").cast("int")).alias("n"), F.max("click_probability").alias("top"), F.max(F.when(F.col("best"), F.col("click_probability"))).alias("own"))
    assert best.where("n <> 1 or top <> own").count() == 0
    shown = firsts(spark, large).withColumn("segment", F.upper(F.trim("customer_segment"))).join(found, ["banner_id", "segment", "banner_size", "position"])
    rate, mean = shown.agg(F.avg("clicked"), F.avg("click_probability")).first()
    loss = shown.agg(F.avg(log_loss_term(F.col("click_probability"), F.col("clicked"))), F.avg(log_loss_term(F.lit(rate), F.col("clicked")))).first()
    assert abs(mean - rate) < 0.1 * rate and loss[0] < loss[1]


def test_later_steps_do_not_change_earlier_choices(spark, small_dir, tmp_path):
    for name in ("customer_profiles", "hierarchy_edges", "hierarchy_values"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    log = spark.read.parquet(f"{small_dir}/campaign_steps.parquet")
    later = F.col("step") >= 5
    turned = log.withColumns({"purchased_cocoa": F.when(later, 3).otherwise(F.col("purchased_cocoa")), "action": F.when(later, "NoAction").otherwise(F.col("action"))})
    turned.write.parquet(str(tmp_path / "campaign_steps.parquet"))
    state = str(tmp_path / "state")
    choices = {(r["customer_id"], r["step"]): r for r in replay.causal_bandit_replay(spark, small_dir, state).collect()}
    assert choices == {(r["customer_id"], r["step"]): r for r in replay.causal_bandit_replay(spark, small_dir, state).collect()}  # from stored models
    others = {(r["customer_id"], r["step"]): r for r in replay.causal_bandit_replay(spark, str(tmp_path)).collect()}
    assert choices.keys() == others.keys() and {s for _, s in choices} == set(range(1, 10))

    def differ(keys):
        return [k for k in keys if choices[k]["action"] != others[k]["action"] or abs(choices[k]["expected_reward"] - others[k]["expected_reward"]) > 1e-6]

    assert not differ(k for k in choices if k[1] <= 5) and differ(k for k in choices if k[1] > 5)


def test_learned_choices_earn_more(spark):
    large = sf_dir("sf0.1")
    found = replay.causal_bandit_replay(spark, large).withColumnRenamed("action", "chosen")
    rows = found.join(campaign.step_rewards(spark, large), ["customer_id", "step"]).toPandas()
    followed = rows[~rows.explored & (rows.chosen == rows.action)]
    assert 0.09 < rows.explored.mean() < 0.11
    assert followed.net_reward.mean() > rows.net_reward.mean()
    assert followed.expected_reward.mean() == pytest.approx(followed.net_reward.mean(), rel=0.5)
