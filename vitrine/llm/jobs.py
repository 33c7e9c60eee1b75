"""Jobs that apply the corpus operators to the ``documents``, ``labels`` and ``pages``
tables of a folder. Each takes ``(spark, table_dir)`` and returns a DataFrame; most
return digests of what the operator found, so that runs can be compared."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    collocations,
    lexicon,
    line_chunks,
    line_frequency,
    packing,
    private_data,
    quality,
    secret_scan,
    sentence_spans,
    simhash,
    url_rules,
)
from vitrine.sources.tables import read_table

#: What sites are allowed and blocked; the longest rule that fits an address decides.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(key: str = "doc_id") -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hexadecimal digits) and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, table_dir, "documents"), words=3, bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text without the passages that stand in an earlier document."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_passages(docs)


def repeated_line_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text without the blocks of lines that stand in an earlier document."""
    return line_chunks.remove_repeated_chunks(read_table(spark, table_dir, "documents").select("doc_id", "text"))


def _strict_count(spans: str, kind: int) -> Column:
    """How many strict spans of one kind a row has."""
    return F.size(F.filter(spans, lambda s: s["strict"] & (s["kind"] == kind))).cast("bigint")


def private_data_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every document: strict matches per kind and a digest of them, and all
    spans as ``kind:start:end``."""
    found = private_data.find_private_data(read_table(spark, table_dir, "documents").select("doc_id", "text")).drop("text")
    kinds = F.array(*map(F.lit, private_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    strict = F.filter("private", lambda s: s["strict"])
    counts = [_strict_count("private", n).alias(f"n_{kind}") for n, kind in enumerate(private_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("private")).alias("spans"))


def secret_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in every document: strict matches per kind and a digest of them, and all spans
    as ``kind:start:end``."""
    found = secret_scan.find_secrets(read_table(spark, table_dir, "documents").select("doc_id", "text")).drop("text")
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    counts = [_strict_count("secrets", n).alias(f"n_{kind}") for n, kind in enumerate(secret_scan.KINDS[:-1])]
    strict = F.filter("secrets", lambda s: s["strict"])
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def phrase_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most above chance."""
    return collocations.collocations(read_table(spark, table_dir, "documents").select("lang", "text"))


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of at most 4096 tokens."""
    docs = read_table(spark, table_dir, "documents")
    return packing.pack_documents(docs, tokenizer_text("word_bpe_49k.json"), end_id=1, most=4096)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely each document is good, learned from two thirds of the labels."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    scorer = quality.fit_quality(docs, read_table(spark, table_dir, "labels").where(~held_out()))
    scored = quality.score_quality(docs, scorer).select("doc_id", held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's number of tokens and digests of its token ids and of the text
    decoded from them."""
    rules = tokenizer_text("byte_bpe_50k.json")
    encoded = lexicon.encode_documents(read_table(spark, table_dir, "documents").select("doc_id", "text"), rules).drop("text")
    return lexicon.decode_documents(encoded, rules).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page's host, path, deciding site rule and verdict."""
    rules = [url_rules.site_rule(*r) for r in SITE_RULES] + [url_rules.word_rule(w) for w in url_rules.BLOCKED_WORDS]
    pages = read_table(spark, table_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).select("page_id", "host", "path", "rule", "verdict", "word")


def quality_rule_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and whether the rules keep it."""
    return line_frequency.judge_quality(read_table(spark, table_dir, "documents").select("doc_id", "text", "source")).drop("text", "source")
