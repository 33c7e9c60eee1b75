"""Streaming jobs over a landing folder that fills in two rounds.

The impression table is cut into four files in ingest_ts order. The first run
sees two files, one per micro-batch; the second run, on the same checkpoint
and output folders, sees all four. The final tables must equal what the batch
definition gives over the whole table: nothing lost, nothing twice.
"""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tests.test_models import FEATURES, _assert_theta_equal, _as_dict, _click_rows, _daily_steps
from vitrine.plans import encoding, learning, streams, weighting
from vitrine.streaming import impressions as feed

PARTS = 4


@pytest.fixture(scope="module")
def landing(tmp_path_factory, mid_dir):
    """Four Parquet files of the impression table, cut by ingest_ts quartiles."""
    folder = tmp_path_factory.mktemp("landing")
    parts = folder / "all"
    parts.mkdir()
    con = duck(mid_dir)
    for i in range(PARTS):
        con.execute(
            f"""COPY (SELECT * FROM (SELECT *, ntile({PARTS}) OVER (ORDER BY ingest_ts, impression_id) AS part
                       FROM impressions) WHERE part = {i + 1} ORDER BY ingest_ts) TO
            '{parts}/part-{i}.parquet' (FORMAT PARQUET)"""
        )
    return folder


def _fill(landing, name: str, files: int) -> str:
    """A landing folder ``name`` holding the first ``files`` parts (hard links)."""
    target = landing / name
    target.mkdir(exist_ok=True)
    for i in range(files):
        dst = target / f"part-{i}.parquet"
        if not dst.exists():
            os.link(landing / "all" / f"part-{i}.parquet", dst)
    return str(target)


def test_clean_stream_restart_gives_no_loss_and_no_duplicates(spark, landing, mid_dir, tmp_path):
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    src = _fill(landing, "clean", 2)
    first = feed.clean_stream(spark, src, out, ckpt, files_per_batch=1)
    assert first.count() == first.select("impression_id").distinct().count()
    _fill(landing, "clean", PARTS)
    final = feed.clean_stream(spark, src, out, ckpt, files_per_batch=1)
    assert_same(final, streams.STREAM_CLEAN_IMPRESSIONS_SQL, mid_dir)


def test_clean_stream_replay_of_a_batch_is_idempotent(spark, landing, mid_dir, tmp_path):
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    src = _fill(landing, "replay", PARTS)
    feed.clean_stream(spark, src, out, ckpt, files_per_batch=2)
    # a batch whose commit was lost is run again on restart: drop the last commit
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    final = feed.clean_stream(spark, src, out, ckpt, files_per_batch=2)
    assert_same(final, streams.STREAM_CLEAN_IMPRESSIONS_SQL, mid_dir)


def test_growing_encoder_laws_across_batches_and_restart(spark, landing, mid_dir, tmp_path):
    state = encoding._fitted(spark, mid_dir).state
    initial = [
        (r["value"], int(r["id"]))
        for r in state.where((F.col("kind") == "category") & (F.col("col_name") == "device_type")).collect()
    ]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    src = _fill(landing, "encoder", 2)
    feed.growing_encoder_stream(spark, src, out, ckpt, initial, "device_type", files_per_batch=1)
    _fill(landing, "encoder", PARTS)
    got = feed.growing_encoder_stream(spark, src, out, ckpt, initial, "device_type", files_per_batch=1).toPandas()
    firsts = duck(mid_dir).execute("SELECT count(DISTINCT impression_id) FROM impressions").fetchone()[0]
    assert len(got) == firsts and got["impression_id"].is_unique
    assert got.loc[got["device_type"].isna(), "device_type_id"].isna().all()
    pairs = got.dropna(subset=["device_type"]).drop_duplicates(["device_type", "device_type_id"])
    assert pairs["device_type"].is_unique and pairs["device_type_id"].is_unique
    ids = dict(zip(pairs["device_type"], pairs["device_type_id"]))
    for value, i in initial:
        if value in ids:
            assert ids[value] == i
    every_id = sorted(set(ids.values()) | {i for _, i in initial})
    assert every_id == list(range(len(every_id)))


def test_daily_partial_fit_matches_numpy_after_restart(spark, landing, mid_dir, tmp_path):
    weights = weighting.stabilized_ipw(spark, mid_dir).select("impression_id", "weight")
    work = str(tmp_path / "fit")
    src = _fill(landing, "fit", 2)
    feed.partial_fit_stream(spark, src, work, weights, learning.click_features, FEATURES, files_per_batch=1)
    _fill(landing, "fit", PARTS)
    got = feed.partial_fit_stream(spark, src, work, weights, learning.click_features, FEATURES, files_per_batch=1)
    rows = _click_rows(mid_dir)
    rows["day"] = pd.to_datetime(rows["ingest_ts"]).dt.date
    _assert_theta_equal(_as_dict(got), _daily_steps(rows, "day"))
