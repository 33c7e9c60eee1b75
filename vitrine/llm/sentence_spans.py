"""Removal of passages that repeat across a corpus, by sliding sentence spans.

For every sentence, the shortest runs of at least two sentences that start and that end
with it and hold enough words are hashed, so the same passage gives the same hashes wherever
it stands. (A sentence long enough for two such runs is cut into clauses first, in every text
alike.) Hashes that occur more than once are found by one global aggregation; every run
but the first of its kind is cut out, and the runs slide by one sentence, so together they
cover the repeated passage from its first sentence to its last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import add_columns, stored, text_key, without_pieces

#: The end of a sentence with the white space after it, or a line break.
_END = re.compile(r"[.!?]+\s+|\s*\n\s*")
_CLAUSE_END = re.compile(r"[,;:]\s+")
_WORD = re.compile(r"\S+\s*")


def _parts(text: str, words: int) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of each sentence. One of twice ``words`` words or more is cut at
    its commas and colons, and what is still as long after every ``words`` words."""

    def cut(start: int, end: int, marks: list[re.Pattern]) -> Iterator[tuple[int, int, list[str]]]:
        found = text[start:end].split()
        if len(found) < 2 * words:
            yield start, end, found
        elif marks:
            at = start
            for m in marks[0].finditer(text, start, end):
                yield from cut(at, m.end(), marks[1:])
                at = m.end()
            yield from cut(at, end, marks[1:])
        else:
            ends = [m.end() for m in _WORD.finditer(text, start, end)]
            places = [start, *ends[words - 1 : -1 : words], end]
            for a, b in zip(places, places[1:], strict=False):
                yield a, b, text[a:b].split()

    at = 0
    for m in _END.finditer(text):
        yield from cut(at, m.end(), [_CLAUSE_END])
        at = m.end()
    yield from cut(at, len(text), [_CLAUSE_END])


def sentence_spans(text: str | None, words: int) -> list[tuple[int, int, bytes]]:
    """Start, end (code points) and 128-bit hash of each run; white space counts as one blank."""
    parts = [p for p in _parts(text or "", words) if p[2]]
    so_far = [0, *accumulate(len(p[2]) for p in parts)]
    runs, first, last = set(), 0, 0
    for i in range(len(parts)):
        last = max(last, i + 2)
        while last <= len(parts) and so_far[last] - so_far[i] < words:
            last += 1
        if last <= len(parts):
            runs.add((i, last))
        while first + 1 < i and so_far[i + 1] - so_far[first + 1] >= words:
            first += 1
        if first < i and so_far[i + 1] - so_far[first] >= words:
            runs.add((first, i + 1))
    spans = []
    for i, last in sorted(runs):
        run = " ".join([w for p in parts[i:last] for w in p[2]])
        spans.append((parts[i][0], parts[last - 1][1], xxhash.xxh3_128_digest(run.encode())))
    return spans


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 20) -> DataFrame:
    """``docs`` without the runs of sentences (of at least ``words`` words) that stand
    earlier in the corpus, and ``removed_chars``, the code points that this took.

    "Earlier" is by ``key``, then by position; the first copy stays whole. Null and
    empty texts stay as they are. Rows equal in key and text count as one document and
    are treated alike. A column named ``removed_chars`` is replaced; an empty table gives
    an empty one.
    """

    def task():
        names = ("start", "end", "hash")
        return lambda texts: ([[dict(zip(names, s, strict=True)) for s in sentence_spans(t, words)] for t in texts],)

    keyed = docs.select(key, text, text_key(text).alias("_text_key"))
    found = add_columns(keyed, [text], "_spans array<struct<start:int,end:int,hash:binary>>", task)
    spans = stored(found.select(key, "_text_key", F.explode("_spans").alias("_s")).select(key, "_text_key", "_s.*"), "spans")
    place = F.struct(F.col(key).alias("key"), F.col("_text_key"), F.col("start"), F.col("end"))
    repeated = spans.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    repeated = stored(repeated, "repeated-spans")  # read back, so that the join below can split a very common span
    same_text = F.col(key).eqNullSafe(F.col("first.key")) & (F.col("_text_key") == F.col("first._text_key"))
    apart = ~same_text | (F.col("start") >= F.col("first.end"))
    later = spans.join(repeated, "hash").where((place > F.col("first")) & apart)
    return without_pieces(docs, later.select(key, "_text_key", "start", "end"), key, text)
