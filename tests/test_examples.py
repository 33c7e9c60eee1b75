"""Small examples with results worked out by hand, refusals, and state kept across runs."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine.functions.quantiles import exact_quantiles
from vitrine.functions.windows import numbered
from vitrine.operators import clean, split
from vitrine.operators.encode import ScaleEncoder, frequency_index
from vitrine.operators.hierarchy import ActionTree
from vitrine.plans import encoding, learning, weighting
from vitrine.sources.export import Feature, TrainingSpec


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_null_flags_come_before_filling(spark):
    df = spark.createDataFrame([(1, 41, "Oslo"), (2, None, "Rome"), (3, 29, None)], "id int, age int, town string")
    got = clean.impute(clean.add_null_flags(df, ["age", "town"]), ["age"], ["town"])
    assert rows(got) == [(1, 41, "Oslo", 0, 0), (2, 0, "Rome", 1, 0), (3, 29, "Other/Unknown", 0, 1)]


def test_merge_whitelist_and_targets(spark):
    df = spark.createDataFrame([("red",), ("blue",), ("green",), (None,)], "c string")
    assert rows(clean.merge_categories(df, {"c": {"warm": ["red"], "cold": ["blue"]}})) == [("cold",), ("green",), ("warm",), (None,)]
    assert rows(clean.merge_categories(df, {"c": {}})) == rows(df)
    assert rows(clean.apply_whitelist(df, {"c": ("rest", ["red"])})) == [("red",), ("rest",), ("rest",), ("rest",)]
    assert rows(clean.add_targets(df, "c", ["red", "blue"])) == [("blue", 0, 1), ("green", 0, 0), ("red", 1, 0), (None, 0, 0)]


def test_rare_levels_are_capped_or_dropped_and_nulls_stay(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", "b", "c", None]], "c string")
    assert rows(clean.cap_to_frequent(df, {"c": 2, "absent": 5})) == [("Other/Unknown",), *[("a",)] * 3, *[("b",)] * 2, (None,)]
    assert rows(clean.keep_frequent_rows(df, {"c": 3})) == [*[("a",)] * 3, (None,)]


def test_where_rare_levels_are_counted(spark):
    df = spark.createDataFrame(list(enumerate("xxxyyz")), "id int, c string")
    config = clean.CleaningConfig(cap={"c": (0, 2)}, cleanup={"c": (0, 3)})
    staged = clean.CleaningPreprocessor(config, counts_on="stage").fit_transform(df)
    assert rows(staged) == [(0, "x"), (1, "x"), (2, "x")]
    raw = clean.CleaningPreprocessor(config, counts_on="raw").fit_transform(df)
    assert rows(raw) == [(0, "x"), (1, "x"), (2, "x"), (5, "Other/Unknown")]
    with pytest.raises(ValueError, match="counts_on"):
        clean.CleaningPreprocessor(config, counts_on="sometimes")


def test_scale_and_encode(spark):
    schema = "banner string, country string, age int"
    encoder = ScaleEncoder(["age"], ["banner", "country"], extendable=["banner"])
    encoder.fit(spark.createDataFrame([("n", "PT", 20), ("m", "FI", 40), ("m", "PT", 60)], schema))
    assert rows(encoder.encode(spark.createDataFrame([("n", "FI", 50)], schema))) == [(1, 0, 0.5)]
    assert rows(encoder.transform(spark.createDataFrame([("z", "PT", 40)], schema))) == [(2, 1, 0.0)]
    before = rows(encoder.state)
    with pytest.raises(ValueError, match=r"unexpected new categories in 'strict' column 'country': \['MT'\]$"):
        encoder.transform(spark.createDataFrame([("y", "MT", 40)], schema))
    assert rows(encoder.state) == before
    with pytest.raises(ValueError, match="subset"):
        ScaleEncoder(["age"], ["banner"], extendable=["country"])


def test_frequency_index_orders_by_count_then_text(spark):
    df = spark.createDataFrame([(v, "k") for v in ["b", "b", "c", "a", None]], "x string, y string")
    assert rows(frequency_index(df, ["x", "y"])) == [("x", "a", 1, 1), ("x", "b", 0, 2), ("x", "c", 2, 1), ("x", None, 3, 1), ("y", "k", 0, 5), ("y", None, 1, 0)]


def test_places_and_quantiles_over_many_partitions(spark):
    df = spark.range(1000, numPartitions=7).select((F.col("id") * 7 % 1000).alias("v"), F.lit("g").alias("g"))
    assert numbered(df, [F.col("v").desc()], "at").where("at <> 999 - v").count() == 0
    assert rows(exact_quantiles(df, "v", [0.0, 0.25, 0.999, 1.0], ["g"])) == [("g", 1000, 0.0, 249.75, pytest.approx(998.001), 999.0)]
    one_value = df.select(F.lit(3.0).alias("v"))
    assert rows(exact_quantiles(one_value, "v", [0.01, 0.85])) == [(1000, 3.0, 3.0)]


def test_actions_expand_to_their_nodes_and_back(spark):
    edges = [("action", "Top", "Left"), ("action", "Top", "Right"), ("action", "Left", "L1"), ("action", "Left", "L2"), ("action", "Right", "R1")]
    costs = [("action", n, "cost", 1.0) for n in ("L1", "L2", "R1", "NoAction")]
    edges.append(("action", "NoAction", "NoAction"))
    tree = ActionTree(spark.createDataFrame(edges, "tree string, parent string, child string"), spark.createDataFrame(costs, "tree string, node string, kind string, value double"))
    chosen = spark.createDataFrame([("L1",), ("L2",), ("R1",), ("Left",), ("NoAction",), ("unheard of",)], "action string")
    assert tree.node_columns == ["L1", "L2", "Left", "R1", "Right"]
    wide = tree.expand(chosen)
    assert rows(wide) == [("L1", 1, 0, 1, 0, 0), ("L2", 0, 1, 1, 0, 0), ("Left", 0, 0, 0, 0, 0), ("NoAction", 0, 0, 0, 0, 0), ("R1", 0, 0, 0, 1, 1), ("unheard of", 0, 0, 0, 0, 0)]
    back = {r["action"]: r["again"] for r in wide.select("action", tree.recover(wide, "again")).collect()}
    assert back == {"L1": "L1", "L2": "L2", "R1": "R1", "Left": "NoAction", "NoAction": "NoAction", "unheard of": "NoAction"}


def test_profile_changes_merge_into_the_stored_table(spark, small_dir, tmp_path):
    changes = spark.read.parquet(os.path.join(small_dir, "customer_profiles.parquet"))
    middle = F.lit(changes.agg(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0])
    state = str(tmp_path / "state")
    for name, part in (("early", F.unix_micros("updated_at") <= middle), ("late", F.unix_micros("updated_at") > middle)):
        changes.where(part).write.parquet(str(tmp_path / name / "customer_profiles.parquet"))
        last = encoding.current_customer_profiles(spark, str(tmp_path / name), state)
    assert rows(last) == rows(encoding.current_customer_profiles(spark, small_dir))


def test_click_model_continues_on_the_next_day(spark, small_dir, tmp_path):
    impressions = spark.read.parquet(os.path.join(small_dir, "impressions.parquet"))
    table, state = str(tmp_path / "impressions.parquet"), str(tmp_path / "state")
    impressions.where("event_ts < '2026-03-04'").write.parquet(table)
    first = rows(learning.incremental_logistic_update(spark, str(tmp_path), state))
    impressions.where("event_ts >= '2026-03-04' AND event_ts < '2026-03-06'").write.mode("append").parquet(table)
    again = rows(learning.incremental_logistic_update(spark, str(tmp_path), state))
    assert again[: len(first)] == first and len({r[0] for r in first}) == 3 and len({r[0] for r in again}) == 5


def test_approximate_clipping_keeps_the_middle(spark, small_dir):
    got = weighting.approx_quantile_clip_weights(spark, small_dir).agg(
        F.avg((F.col("weight") == F.col("weight_clipped")).cast("int")), F.max("weight_clipped"), F.max("weight")
    ).first()
    assert got[0] > 0.83 and got[1] <= got[2]
