"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each is a function of (spark, docs, table_dir); its
result is written as Parquet and read again as the next one's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import jobs, line_chunks, packing, private_data, quality, simhash
from vitrine.llm.common import stored, text_key
from vitrine.sources.tables import read_table


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` of the new text."""
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = read_table(spark, table_dir, "labels").where(~jobs.held_out())
    return quality.score_quality(docs, quality.fit_quality(docs, labels)).where("score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cuts out blocks of lines that an earlier document has, and drops documents of which
    no word is left."""
    cut = line_chunks.remove_repeated_chunks(docs)
    return _like(docs, cut.where((F.col("removed_chars") == 0) | F.col("text").rlike("\\S")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: that of the smallest id, null ids last."""
    # The id alone does not tell rows apart: it may be null or repeat with another text.
    rows = docs.withColumn("_row", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", text_key().alias("text_key")))
    groups = simhash.near_duplicate_groups(rows, "_row", words=3, bits=3)
    first = stored(groups.where("_row = component_id").groupBy("_row").agg(F.count("*").alias("_copies")), "first-of-groups")
    kept = rows.join(first, "_row")
    once = kept.where("_copies = 1").select(docs.columns)
    if first.where("_copies > 1").isEmpty():
        return once
    return once.union(kept.where("_copies > 1").dropDuplicates(["_row"]).select(docs.columns))


def mask_private_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    found = private_data.find_private_data(docs)
    return _like(docs, found.withColumn("text", private_data.masked(F.col("text"), F.col("private"))))


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The token pieces, with their ids, in sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_text("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("private data", mask_private_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``table_dir``."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name.lower().replace(" ", "-"))
    return docs
