"""Near duplicates by SimHash fingerprints, compared through anchor points.

A fingerprint has 64 bits; bit i is set when more than half of the text's word
shingles have bit i set in their hash. Two texts are linked when their
fingerprints differ in few bits.

Links are found without comparing all pairs. Two fingerprints with at most three
differing bits differ in at most one bit of one half. The anchors of a half are the
words of the Hamming code over 31 of its bits: every value lies within one bit (the
covering radius) of exactly one anchor, its home, so a partner at one more bit lies
within two bits (radius plus threshold) of the same anchor. Each fingerprint goes to
its home and to the 16 anchors within two bits, and whole fingerprints are compared
at each anchor, home against visitors.

Equal fingerprints are merged first, so large groups of copies cost one row. An
anchor with very many different fingerprints is split by the skew handling of the
shuffled join, and only true links leave it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import add_columns, stored
from vitrine.llm.components import component_roots

MOST_BITS = 3
_ANCHOR_BITS = 0xFFFFFFFE


def fingerprint(text: str | None, words: int = 3) -> int:
    """The signed 64-bit SimHash of ``text``: ASCII letters lower-cased, words between
    ASCII white space, shingles of ``words`` words with repeats. 0 without words."""
    found = (text or "").encode().lower().split()
    shingles = list(map(b" ".join, zip(*(found[i:] for i in range(words))))) or ([b" ".join(found)] if found else [])
    if not shingles:
        return 0
    counts = np.zeros(64, np.int64)
    for start in range(0, len(shingles), 1 << 16):
        some = shingles[start : start + (1 << 16)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, some, repeat(42)), np.uint64, len(some))
        counts += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` (bigint). Null and empty texts get 0."""

    def task():
        return lambda texts: ([fingerprint(t, words) for t in texts],)

    return add_columns(docs, [text], "fingerprint bigint", task)


def _homes_and_visits(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    half = F.explode(
        F.array(
            F.struct(F.lit(0).alias("side"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("bits")),
            F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fingerprint", 32).alias("bits")),
        )
    ).alias("half")
    halves = prints.select("fingerprint", half).select("fingerprint", "half.side", "half.bits")
    # The syndrome: the XOR of the positions of the set bits.
    masks = [sum(1 << i for i in range(32) if i >> k & 1) for k in range(5)]
    syndrome = sum(((F.bit_count(F.col("bits").bitwiseAND(m)) % 2) * (1 << k) for k, m in enumerate(masks)), F.lit(0))
    halves = halves.withColumn("syndrome", syndrome.cast("int"))

    def anchor(i: Column) -> Column:
        """The anchor reached by flipping bit i and the bit that then makes a code word."""
        one, other = (F.call_function("shiftleft", F.lit(1).cast("bigint"), k) for k in (i, i.bitwiseXOR(F.col("syndrome"))))
        word = F.col("bits").bitwiseXOR(one).bitwiseXOR(other).bitwiseAND(_ANCHOR_BITS)
        return word.bitwiseOR(F.call_function("shiftleft", F.col("side").cast("long"), F.lit(32)))

    homes = halves.select(anchor(F.lit(0)).alias("anchor"), F.col("fingerprint").alias("home"))
    near = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: (i < i.bitwiseXOR(F.col("syndrome"))) | ((i == 0) & (F.col("syndrome") == 0))),
        anchor,
    )
    return homes, halves.select(F.explode(near).alias("anchor"), F.col("fingerprint").alias("visitor"))


def fingerprint_links(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of different ``fingerprint`` values of ``prints`` that differ in
    at most ``bits`` (up to 3) bits. A pair may come twice."""
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be from 0 to {MOST_BITS}")
    homes, visits = _homes_and_visits(prints.select("fingerprint").distinct())
    close = F.bit_count(F.col("home").bitwiseXOR(F.col("visitor"))) <= bits
    met = homes.join(visits, (homes["anchor"] == visits["anchor"]) & (F.col("home") < F.col("visitor")) & close)
    return met.select(F.col("home").alias("a"), F.col("visitor").alias("b"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = MOST_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest non-null key that the row reaches over links of
    at most ``bits`` differing bits, itself included; null if all of them are null.
    Texts without words have fingerprint 0 and link like others. Repeated rows stay
    repeated; an empty table gives an empty table.
    """
    prints = stored(add_fingerprints(docs.select(key, text), text, words).select(key, "fingerprint"), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = component_roots(fingerprint_links(prints, bits)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )
