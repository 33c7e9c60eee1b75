"""Document fingerprints from spot signatures.

A spot is a common word; its signature is the chain of the next content words. Common
words stand all over natural prose but seldom in menus and tables, so the signatures
follow the running text. Chains without a spot join them if their own hash picks them, by
the same rule in every text, so texts with few common words are described too. A
fingerprint is the set of a text's signatures. Fingerprints are compared by Jaccard
likeness, and sets whose sizes alone rule out a likeness are not compared at all: for
near duplicates they are dealt into partitions by size, and only equal or neighbouring
partitions meet. SQL expressions alone.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import let, stored
from vitrine.llm.components import component_roots

#: Common words of English, German, French and Spanish, and the bar between table cells.
COMMON_WORDS = (
    "| "
    "a an and are as at be by for from has have in is it of on or that the this to was were will with "
    "als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von war zu "
    "au avec ce dans de du elle en est et il la le les ne pas par pour que qui se sur un une "
    "al como con del el era las lo los más no para por su una y"
).split()


#: Of the chains without a spot, one in so many is picked by its hash.
PICKED_ONE_IN = 4

#: So many of them, the smallest by hash, are picked in any case.
PICKED_LEAST = 10

#: Signatures are counted in so many classes to tell rare ones from common ones.
COUNTED = 1 << 18


def signatures(text: Column, chain: int = 2) -> Column:
    """The sorted distinct signature hashes (array<int>) of a text: for each common word,
    itself and the next ``chain`` content words, and of the chains that start elsewhere
    those that their hash picks. An edit changes only the signatures near it, however
    many spots there are. A text without content words has one signature, of the whole
    text; an empty or null text has none."""

    def content(words: Column) -> Column:
        def marked(w: Column, i: Column) -> Column:
            before = F.get(words, i - 1)
            spot = F.when(before.isin(COMMON_WORDS), before)
            return F.when((w != "") & ~w.isin(COMMON_WORDS), F.struct(spot.alias("spot"), w.alias("word")))

        return let(F.array_compact(F.transform(words, marked)), chains)

    def chains(words: Column) -> Column:
        def signature(w: Column, i: Column) -> Column:
            return F.hash(w["spot"], w["word"], *[F.get(words, i + k)["word"] for k in range(1, chain)])

        def with_picked(others: Column) -> Column:
            picked = F.filter(others, lambda h: h % PICKED_ONE_IN == 0)
            at_spots = F.transform(words, lambda w, i: F.when(w["spot"].isNotNull(), signature(w, i)))
            return F.array_sort(F.array_distinct(F.array_compact(F.concat(at_spots, picked, F.slice(others, 1, PICKED_LEAST)))))

        elsewhere = F.transform(words, lambda w, i: F.when(w["spot"].isNull(), signature(w, i)))
        return let(F.array_sort(F.array_distinct(F.array_compact(elsewhere))), with_picked)

    whole = F.coalesce(text, F.lit(""))
    found = let(F.split(F.lower(whole), "[^\\p{L}\\p{N}|]+"), content)
    return let(found, lambda s: F.when((F.size(s) == 0) & (whole != ""), F.array(F.hash(whole))).otherwise(s))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets, 0 without comparing them if their sizes keep
    it below ``least``. Two empty sets are alike."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(small < least * large, 0.0).otherwise(let(both, lambda n: n / (small + large - n)))


def fingerprint_text(signature_set: Column) -> Column:
    """The fingerprint as text: the signature hashes in order, blank-separated."""
    return F.array_join(signature_set.cast("array<string>"), " ")


def _commonness(sets: DataFrame) -> Column:
    """For each of ``COUNTED`` classes of signatures, the logarithm of how often they come in ``sets``."""
    counted = sets.select(F.explode("set").alias("s")).groupBy(F.pmod("s", F.lit(COUNTED)).alias("at")).count()
    levels = [0] * COUNTED
    for row in counted.select("at", F.floor(F.log2("count")).cast("int").alias("level")).collect():
        levels[row["at"]] = row["level"]
    return F.from_json(F.lit(json.dumps(levels)), "array<int>")


def _meetings(sets: DataFrame, least: float) -> DataFrame:
    """``id`` and ``size`` of each of ``sets`` at every ``meeting``: one for each of its rarest
    signatures and each of the two size classes where sets as alike as ``least`` can be."""
    levels, size = _commonness(sets), F.size("set")
    ranked = F.array_sort(F.transform("set", lambda s: F.get(levels, F.pmod(s, F.lit(COUNTED))).cast("bigint") * (1 << 32) + s))
    rarest = F.slice(ranked, F.lit(1), (size - F.ceil(size * least - 1e-9) + 1).cast("int"))
    part = F.floor(F.log(size.cast("double")) / -math.log(least) + 1e-9)
    dealt = sets.where(size > 0).select("id", size.alias("size"), part.alias("part"), F.explode(rarest).alias("signature"))
    return dealt.select("id", "size", F.explode(F.array(*[F.xxhash64("signature", F.col("part") + i) for i in (0, 1)])).alias("meeting"))


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets have a likeness of ``least``."""
    first, second = (sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}")) for c in ("a", "b"))
    both = pairs.join(first, "a").join(second, "b")
    return both.where(likeness(F.col("set_a"), F.col("set_b"), least) >= least).select("a", "b")


def near_duplicate_groups(prints: DataFrame, key: str, signature_set: str, least: float = 0.8) -> DataFrame:
    """``key`` and ``near_group`` of each row of ``prints``: the smallest key that it reaches over
    texts whose signature sets have a likeness of at least ``least``, itself included.

    Equal sets are merged first. Sets are dealt by the logarithm of their size, so alike ones
    are in equal or neighbouring classes. Of sets this alike, at least one of the few rarest
    signatures is common, so only sets that share one of these meet. Each is compared with
    the smallest id of most of its meetings, which links a large group of copies without
    its pairs; after that, only sets that aren't linked yet are compared with the others they meet.

    Texts without signatures are one group. Keys should be unique: rows that repeat one come
    once each, with the group of their own text. A set all of whose keys are null has a null
    group. An empty table gives an empty one.
    """
    rows = stored(prints.select(F.col(key).alias("key"), F.col(signature_set).alias("set")), "signature-sets")
    sets = stored(rows.groupBy("set").agg(F.min("key").alias("id")), "distinct-sets")
    known = sets.where("id is not null")
    meetings = _meetings(known, least)
    leaders = stored(meetings.groupBy("meeting").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").drop("last"), "leaders")
    met = stored(meetings.join(leaders, "meeting"), "meetings")

    to_leaders = met.where("id <> leader").groupBy(F.col("id").alias("b")).agg(F.mode("leader", True).alias("a"))
    links = stored(_alike(stored(to_leaders, "pairs-with-leaders"), known, least), "links-to-leaders")
    roots = component_roots(links)
    for name in ("id", "leader"):
        met = met.join(roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root")), name, "left")
    met = stored(met.select("meeting", "id", "size", F.coalesce("id_root", "id").alias("root"), F.coalesce("leader_root", "leader").alias("main")), "linked-meetings")
    apart = met.where("root <> main").select("meeting", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "root")])
    fits = F.least("size", "other_size") >= least * F.greatest("size", "other_size") - 1e-9
    rest = met.join(apart, "meeting").where((F.col("root") != F.col("other_root")) & fits)
    rest = stored(rest.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct(), "other-pairs")
    roots = component_roots(links.select("a", "b").union(_alike(rest, known, least)))

    def digest(c: str) -> list[Column]:
        return [F.xxhash64(c).alias("h"), F.xxhash64(F.lit(1), c).alias("i")]

    groups = sets.select(F.col("id").alias("node"), *digest("set")).join(roots, "node", "left")
    groups = stored(groups.select("h", "i", F.coalesce("root", "node").alias("near_group")), "groups")
    return rows.select(F.col("key").alias(key), *digest("set")).join(groups, ["h", "i"]).select(key, "near_group")
