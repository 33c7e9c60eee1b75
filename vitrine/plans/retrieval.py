"""Finding banners by their learned vectors, and testing how well models rank them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.exprs import vector_sum
from vitrine.operators import embed, split
from vitrine.plans.base import firsts, table
from vitrine.plans.embeddings import CODES_SQL, PARAMETER_ROWS_SQL, _fm_logit_sql, _joined_sql, params
from vitrine.plans.splits import TEMPORAL_SPLIT_SQL, TEST_DAYS, VAL_DAYS
from vitrine.sources.inputs import FIRST_DELIVERIES_SQL, with_ctes
from vitrine.sources.tables import collect_bounded

#: Banners that a task holds in memory.
MOST_BANNERS = 1_000_000
BANNERS_AT_ONCE = 256


def largest_products(vectors: np.ndarray, items: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each row of ``vectors`` the ``k`` items with the largest dot products (ties: smaller
    id), these products, and how many products were computed.

    ``items`` are sorted by falling length. No product exceeds the product of the lengths, so a
    row is done once the next item is too short to beat its k-th best."""
    k = min(k, len(items))
    lengths, sizes = np.linalg.norm(items, axis=1), np.linalg.norm(vectors, axis=1)
    best = np.full((len(vectors), k), -np.inf)
    named = np.full((len(vectors), k), np.iinfo(np.int64).max)
    computed, start = 0, 0
    while start < len(items):
        open_rows = np.flatnonzero(sizes * lengths[start] * (1 + 1e-12) >= best[:, -1])
        if not len(open_rows):
            break
        block = slice(start, start + BANNERS_AT_ONCE)
        found = np.einsum("nk,mk->nm", vectors[open_rows], items[block])
        computed += found.size
        scores = np.concatenate([best[open_rows], found], axis=1)
        names = np.concatenate([named[open_rows], np.broadcast_to(ids[block], found.shape)], axis=1)
        order = np.lexsort((names, -scores), axis=1)[:, :k]
        best[open_rows], named[open_rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
        start += BANNERS_AT_ONCE
    return named, best, computed


def banners_like_clicked(spark: SparkSession, table_dir: str, first: int = 5) -> DataFrame:
    """The active banners whose vectors are most like the mean vector of those that a customer clicked."""
    vectors = params(spark, table_dir).where("field = 'banner_id'").select(F.col("id").alias("banner_id"), "w", "v")
    clicks = firsts(spark, table_dir).where("clicked = 1").select("customer_id", "banner_id")
    customers = embed.mean_vectors(clicks.join(vectors, "banner_id"), ["customer_id"]).select("customer_id", "v_mean")
    active = table(spark, table_dir, "banners").where("retired_at is null").join(vectors, "banner_id").select("banner_id", "v")
    rows = collect_bounded(active, MOST_BANNERS, "the table of active banners")
    items, ids = np.array([r["v"] for r in rows]).reshape(len(rows), -1), np.array([r["banner_id"] for r in rows], np.int64)
    order = np.lexsort((ids, -np.linalg.norm(items, axis=1)))
    shipped = spark.sparkContext.broadcast((items[order], ids[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, names = shipped.value
        for batch in batches:
            if batch.num_rows and len(names):
                wanted = np.array(batch.column(1).to_pylist())
                found, scores, _ = largest_products(wanted, known, names, first)
                k = found.shape[1]
                columns = [np.repeat(batch.column(0).to_numpy(), k), np.tile(np.arange(1, k + 1, dtype=np.int32), len(wanted)), found.ravel(), scores.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["customer_id", "rank", "banner_id", "similarity"])

    return customers.mapInArrow(run, "customer_id bigint, rank int, banner_id bigint, similarity double")


BANNERS_LIKE_CLICKED_SQL = with_ctes(
    """
SELECT customer_id, CAST(rank AS INTEGER) AS rank, banner_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(similarity, 12) DESC, banner_id) AS rank FROM (
    SELECT c.customer_id, b.banner_id, list_dot_product(c.v, p.v) AS similarity
    FROM c CROSS JOIN banners b JOIN p ON p.id = b.banner_id WHERE b.retired_at IS NULL)) WHERE rank <= 5""",
    p="SELECT DISTINCT ON (id) id, v FROM fm_parameters WHERE field = 'banner_id'",
    f=FIRST_DELIVERIES_SQL,
    c="SELECT customer_id, [" + ", ".join(f"avg(v[{k}])" for k in range(1, 9)) + "] AS v FROM f JOIN p ON p.id = f.banner_id WHERE clicked = 1 GROUP BY customer_id",
)


CONTEXT_FIELDS = [f for f in embed.FIELDS if f not in ("banner_id", "product_id")]


def ranking_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """How high the factorization machine and plain popularity rank the banners that customers
    clicked on the test days, among all banners active at the time."""
    parameters = params(spark, table_dir)
    labelled = split.temporal_labels(firsts(spark, table_dir), "event_ts", VAL_DAYS, TEST_DAYS).where("clicked = 1")
    popular = labelled.where("split <> 'test'").groupBy("banner_id").agg(F.count("*").alias("clicks"))
    zero = F.array(*[F.lit(0.0)] * embed.FACTORS)
    banners = table(spark, table_dir, "banners").join(popular, "banner_id", "left")
    for field in ("banner_id", "product_id"):
        own = parameters.where(F.col("field") == field).select(F.col("id").alias(field), F.col("w").alias(f"w_{field}"), F.col("v").alias(f"v_{field}"))
        banners = banners.join(own, field, "left")
    # What a banner adds to the logit: its weights, the product of its own two vectors, and theirs with the context.
    pair = F.aggregate(F.zip_with(F.coalesce("v_banner_id", zero), F.coalesce("v_product_id", zero), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    weight = F.coalesce("w_banner_id", F.lit(0.0)) + F.coalesce("w_product_id", F.lit(0.0)) + pair
    rows = collect_bounded(
        banners.select(
            "banner_id", F.unix_micros("created_at").alias("created"), F.unix_micros("retired_at").alias("retired"), F.coalesce("clicks", F.lit(0)).alias("clicks"),
            weight.alias("weight"), vector_sum(["v_banner_id", "v_product_id"], embed.FACTORS).alias("vector"),
        ),
        MOST_BANNERS, "the banner table",
    )
    far = np.iinfo(np.int64).max
    shipped = spark.sparkContext.broadcast(
        {
            "id": np.array([r["banner_id"] for r in rows], np.int64), "created": np.array([r["created"] for r in rows], np.int64),
            "retired": np.array([far if r["retired"] is None else r["retired"] for r in rows], np.int64), "clicks": np.array([r["clicks"] for r in rows], float),
            "weight": np.array([r["weight"] for r in rows], float), "vector": np.array([r["vector"] for r in rows], float).reshape(len(rows), embed.FACTORS),
        }
    )
    tested = embed.attach_parameters(embed.field_codes(labelled.where("split = 'test'")), parameters, CONTEXT_FIELDS)
    context = vector_sum([f"v_{f}" for f in CONTEXT_FIELDS], embed.FACTORS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = shipped.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                clicked, time = part.column(0).to_numpy(), part.column(1).to_numpy()
                there = (b["created"] <= time[:, None]) & (b["retired"] > time[:, None])
                own = (b["id"] == clicked[:, None]) & there
                kept = np.flatnonzero(own.any(axis=1))
                at, there = own[kept].argmax(axis=1), there[kept]
                scores = b["weight"] + np.einsum("nk,mk->nm", np.array(part.column(2).to_pylist(), float).reshape(-1, embed.FACTORS)[kept], b["vector"])
                for method, values in (("factorization_machine", scores), ("popularity", np.broadcast_to(b["clicks"], scores.shape))):
                    mine = values[np.arange(len(kept)), at][:, None]
                    ahead = there & ((values > mine) | ((values == mine) & (b["id"] < clicked[kept][:, None])))
                    yield pa.RecordBatch.from_arrays([pa.array([method] * len(kept), pa.string()), pa.array(1 + ahead.sum(axis=1))], names=["method", "rank"])

    ranks = tested.select("banner_id", F.unix_micros("event_ts"), context).mapInArrow(run, "method string, rank bigint")
    every = spark.createDataFrame([("factorization_machine",), ("popularity",)], "method string")
    share = {f"hit_rate_{k}": F.avg((F.col("rank") <= k).cast("double")) for k in (1, 5)}
    return every.join(ranks, "method", "left").groupBy("method").agg(
        F.count("rank").alias("n"), *[v.alias(k) for k, v in share.items()], F.avg(1 / F.col("rank")).alias("mean_reciprocal_rank")
    )


RANKING_BACKTEST_SQL = with_ctes(
    """
SELECT m.method, count(r.rank) AS n, avg(CASE WHEN r.rank = 1 THEN 1.0 WHEN r.rank > 1 THEN 0.0 END) AS hit_rate_1,
  avg(CASE WHEN r.rank <= 5 THEN 1.0 WHEN r.rank > 5 THEN 0.0 END) AS hit_rate_5, avg(1.0 / r.rank) AS mean_reciprocal_rank
FROM (VALUES ('factorization_machine'), ('popularity')) m(method) LEFT JOIN (
  SELECT method, clicked_banner, c_banner_id,
    row_number() OVER (PARTITION BY method, impression_id ORDER BY round(value, 12) DESC, c_banner_id) AS rank
  FROM (SELECT impression_id, clicked_banner, c_banner_id, 'factorization_machine' AS method, logit AS value FROM scored
        UNION ALL SELECT impression_id, clicked_banner, c_banner_id, 'popularity', coalesce(n, 0) FROM scored LEFT JOIN popular ON banner_id = c_banner_id)
) r ON r.method = m.method AND r.clicked_banner = r.c_banner_id GROUP BY m.method""",
    f=FIRST_DELIVERIES_SQL,
    codes=CODES_SQL,
    sp=TEMPORAL_SPLIT_SQL,
    p=PARAMETER_ROWS_SQL,
    popular="SELECT f.banner_id, count(*) AS n FROM f JOIN sp USING (impression_id) WHERE clicked = 1 AND sp.split <> 'test' GROUP BY f.banner_id",
    c="""SELECT codes.* REPLACE (b.banner_id AS c_banner_id, b.product_id AS c_product_id), f.banner_id AS clicked_banner
FROM codes JOIN f USING (impression_id) JOIN sp USING (impression_id)
JOIN banners b ON b.created_at <= f.event_ts AND (b.retired_at IS NULL OR b.retired_at > f.event_ts)
WHERE f.clicked = 1 AND sp.split = 'test'""",
    scored=f"SELECT c.impression_id, c.clicked_banner, c.c_banner_id, {_fm_logit_sql(embed.FIELDS)} AS logit {_joined_sql(embed.FIELDS)}",
)
