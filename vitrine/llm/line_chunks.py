"""Removal of repeated blocks of lines.

Every document is cut into chunks of lines where a rolling hash over the hashes of the last
two lines has a certain remainder, so the same lines are cut alike wherever they stand and
however many lines come before them. Chunks whose hash repeats across the corpus are
compared byte by byte, and every copy but the first is removed.

A copied block seldom begins and ends at such a boundary, and may be too short to hold two
of them. Every two neighbouring lines are therefore treated as a chunk as well: these carry
a match on to the first and the last line of the block.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import add_columns, stored, text_key, without_pieces

#: A boundary follows one in so many lines.
LINES_A_CHUNK = 4


def line_chunks(text: str | None) -> list[tuple[int, int, int]]:
    """Start, end (code points, the line break included) and signed hash of each chunk of two
    or more lines, and of each two neighbouring lines. Blank lines do not count as lines;
    those between two lines belong to the chunk."""
    places, chunks, at = [], set(), 0
    begin = before = 0  # the first line of the chunk, the hash of the last line
    for line in (text or "").split("\n"):
        start, at = at, at + len(line) + 1
        if line and not line.isspace():
            places.append((start, min(at, len(text))))
            now = xxhash.xxh64_intdigest(line)
            last = len(places) - 1
            if last:
                chunks.add((places[last - 1][0], places[last][1]))
            if (31 * before + now) % LINES_A_CHUNK == 0:
                if last > begin:
                    chunks.add((places[begin][0], places[last][1]))
                begin = last + 1
            before = now
    return [(a, b, xxhash.xxh64_intdigest(text[a:b].removesuffix("\n")) - (1 << 63)) for a, b in sorted(chunks)]


def later_copies(chunks: DataFrame, key: str) -> DataFrame:
    """The rows of ``chunks`` whose ``hash`` and ``bytes`` both stand at an earlier place
    (``key``, ``_text_key``, ``start``) and do not overlap the first one."""
    place = F.struct(F.col(key).alias("key"), F.col("_text_key"), F.col("start"), F.col("end"))
    firsts = chunks.groupBy("hash", "bytes").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    same_text = F.col(key).eqNullSafe(F.col("first.key")) & (F.col("_text_key") == F.col("first._text_key"))
    apart = ~same_text | (F.col("start") >= F.col("first.end"))
    return chunks.join(stored(firsts, "first-line-chunks"), ["hash", "bytes"]).where((place > F.col("first")) & apart)


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the blocks of two or more lines that stand earlier in the corpus, and
    ``removed_chars``, the code points that this took.

    "Earlier" is by ``key``, then by position. Single lines are never removed. Null and
    empty texts stay as they are. Rows equal in key and text count as one document and
    are treated alike. A column named ``removed_chars`` is replaced; an empty table gives
    an empty one.
    """

    def task():
        names = ("start", "end", "hash")
        return lambda texts: ([[dict(zip(names, c, strict=True)) for c in line_chunks(t)] for t in texts],)

    keyed = docs.select(key, text, text_key(text).alias("_text_key"))
    found = add_columns(keyed, [text], "_chunks array<struct<start:int,end:int,hash:bigint>>", task)
    chunks = stored(
        found.select(key, "_text_key", F.explode("_chunks").alias("_c")).select(key, "_text_key", "_c.*"), "line-chunks"
    )
    # Stored, so that the joins can split a very common chunk.
    repeated = stored(chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "repeated-line-chunks")
    suspects = chunks.join(repeated, "hash").groupBy(F.col(key).alias("_key"), F.col("_text_key").alias("_suspect_key")).agg(
        F.collect_list(F.struct("start", "end", "hash")).alias("_suspects")
    )
    # The bytes of suspects only, then the first place of each distinct chunk.
    held = keyed.join(suspects, keyed[key].eqNullSafe(suspects["_key"]) & (keyed["_text_key"] == suspects["_suspect_key"]))
    piece = F.rtrim(F.substring(F.col(text), F.col("_s.start") + 1, F.col("_s.end") - F.col("_s.start")), F.lit("\n"))
    copies = stored(
        held.select(key, "_text_key", text, F.explode("_suspects").alias("_s")).select(
            key, "_text_key", "_s.*", piece.alias("bytes")
        ),
        "line-chunk-copies",
    )
    return without_pieces(docs, later_copies(copies, key), key, text)
