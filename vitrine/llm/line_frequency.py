"""Quality rules on words and on lines that many documents of a host share.

Within a text: too few words, or too many words in repeated three-word windows. Across
documents: lines are normalised and hashed, the distinct documents of a host that hold
each line are counted, lines over the limit are removed, and documents that are depleted by
it are rejected.

Built from SQL expressions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import let, stored, text_key

_BLANK = "[ \\t-\\r]+"


def words_of(text: Column) -> Column:
    """The words between ASCII white space."""
    return F.filter(F.split(text, _BLANK), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that occur twice or more in ``words``.

    Windows are sorted by hash with their positions, so equal ones are neighbours. Each
    repeated window covers three words, less those that the next one covers too."""

    def covered(places: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(3), p - s["last"])).alias("n")),
            lambda s: s["n"],
        )

    def neighbours(windows: Column) -> Column:
        def again(w: Column, i: Column) -> Column:
            return w["h"].eqNullSafe(F.get(windows, i - 1)["h"]) | w["h"].eqNullSafe(F.get(windows, i + 1)["h"])

        found = F.filter(windows, again)
        return covered(F.sort_array(F.transform(found, lambda w: w["i"])))

    def windows(w: Column) -> Column:
        hashes = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
        )
        return let(F.sort_array(hashes), neighbours)

    return let(words, windows)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (bigint) of each whole text; null texts have none of them."""
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("_words", words_of(whole)).withColumn("_lines", F.filter(F.split(whole, "\n"), lambda x: x.rlike("[^ \\t-\\r]")))
    return counted.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.aggregate("_words", F.lit(0), lambda n, w: n + F.length(w)).cast("bigint"),
            "n_symbols": (F.size(F.split(whole, "[#*$%&|<>]")) - 1).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("bigint"),
        }
    ).drop("_words", "_lines")


def _normal(line: Column) -> Column:
    """A line in lower case, with single blanks."""
    return F.trim(F.regexp_replace(F.lower(line), "\\s+", " "))


def _own_place(docs: DataFrame, text: str, host: str) -> list[Column]:
    return [F.coalesce(F.col(host), F.lit("")).alias("_host"), text_key(text).alias("_text_key")]


def shared_lines(docs: DataFrame, text: str, host: str, least_documents: int) -> DataFrame:
    """Per host and text (``_host``, ``_text_key``) that has any: ``_shared``, the hashes of its
    lines that stand in at least ``least_documents`` documents of the host, however many it
    has. Exact copies count as one document."""
    hashed = F.transform(
        F.split(F.col(text), "\n"), lambda x: F.struct(F.xxhash64(_normal(x)).alias("line"), F.size(words_of(x)).alias("words"))
    )
    each = docs.select(*_own_place(docs, text, host), F.explode(hashed).alias("_l")).where("_l.words > 0")
    held = stored(each.select("_host", "_text_key", "_l.line").distinct(), "host-lines")
    # Stored, so that the join can split a line that most documents of a host have.
    often = stored(held.groupBy("_host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents), "shared-lines")
    return held.join(often, ["_host", "line"]).groupBy("_host", "_text_key").agg(F.collect_set("line").alias("_shared"))


def without_shared_lines(docs: DataFrame, text: str = "text", host: str = "source", least_documents: int = 10) -> DataFrame:
    """``docs`` without the lines that many documents of their host share (see ``shared_lines``).
    Null texts stay null; repeated rows stay and are treated alike."""
    shared = shared_lines(docs, text, host, least_documents)
    own_host, own_key = _own_place(docs, text, host)
    own = docs.withColumn("_own_host", own_host).withColumn("_own_key", own_key)
    both = own.join(shared, (own["_own_host"] == shared["_host"]) & (own["_own_key"] == shared["_text_key"]), "left")
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("_shared", F.xxhash64(_normal(x))))
    cleaned = F.when(F.col("_shared").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return both.select(*[cleaned.alias(c) if c == text else F.col(c) for c in docs.columns])


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    least_documents: int = 10,
    least_words: int = 50,
    most_shared: float = 0.7,
) -> DataFrame:
    """``docs`` with the text as ``without_shared_lines`` leaves it, and with ``text_counts`` of
    the whole text, ``base_failed``, ``kept`` and ``shared``.

    ``base_failed``: fewer than ``least_words`` words, or over half of them in repeated windows.
    ``shared``: the share of words that goes with the shared lines. ``kept``: neither failed nor
    depleted, with fewer than ``least_words`` words left or ``shared`` over ``most_shared``.
    Null texts count as empty, null hosts as one host; repeated rows stay and are judged
    alike; an empty table gives an empty one.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    given = docs.drop(*made, "base_failed", "kept", "shared")
    counted = without_shared_lines(text_counts(given, text), text, host, least_documents)
    words_left = F.size(words_of(F.coalesce(F.col(text), F.lit(""))))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumn("_left", words_left).withColumn("shared", F.when(F.col("n_words") > 0, 1 - F.col("_left") / F.col("n_words")).otherwise(0.0))
    kept = ~failed & (F.col("_left") >= least_words) & (F.col("shared") <= most_shared)
    return judged.select(*given.columns, *made, failed.alias("base_failed"), kept.alias("kept"), "shared")
