"""Seeded draws of different jobs, hierarchy closure, and streams over folder tables."""

import os

from pyspark.sql import functions as F

from vitrine.operators.hierarchy import closure
from vitrine.plans import campaign, encoding, splits, streams
from vitrine.sources import store


def test_sample_split_and_action_are_independent(spark, mid_dir):
    sample = encoding.sampled_training_read(spark, mid_dir).select("impression_id")
    test_share = splits.stratified_split(spark, mid_dir).join(sample, "impression_id").agg(F.avg((F.col("split") == "test").cast("int"))).first()[0]
    assert 0.15 < test_share < 0.25
    tested = splits.random_split(spark, mid_dir).where("split = 'test'").select("customer_id")
    assert campaign.random_action_assignment(spark, mid_dir).join(tested, "customer_id").select("action").distinct().count() == 6


def test_closure_of_a_deep_chain_and_a_cycle(spark):
    chain = [("t", f"n{i:02}", f"n{i + 1:02}") for i in range(49)] + [("c", "a", "b"), ("c", "b", "a")]
    got = {tuple(r) for r in closure(spark.createDataFrame(chain, "tree string, parent string, child string")).collect()}
    wanted = {("t", f"n{i:02}", f"n{j:02}") for i in range(50) for j in range(i + 1)}
    assert got == wanted | {("c", x, y) for x in "ab" for y in "ab"}


def test_stream_over_a_folder_table_resumes(spark, small_dir, tmp_path):
    table, state = str(tmp_path / "tables"), str(tmp_path / "state")
    rows = spark.read.parquet(os.path.join(small_dir, "impressions.parquet"))
    folder = os.path.join(table, "impressions.parquet")
    half = F.pmod("impression_id", F.lit(2))
    rows.where(half == 0).write.parquet(folder)
    # A first batch that stopped halfway left an empty folder.
    os.makedirs(os.path.join(state, "table", "batch_id=0", "_temporary"))
    first = streams.stream_clean_impressions(spark, table, state).count()
    assert first == rows.where(half == 0).select("impression_id").distinct().count()
    rows.where(half == 1).write.mode("append").parquet(folder)
    again = streams.stream_clean_impressions(spark, table, state)
    assert again.count() == again.select("impression_id").distinct().count() == rows.select("impression_id").distinct().count()
    assert store.is_folder(spark, folder) and not store.is_folder(spark, os.path.join(table, "*.parquet"))
