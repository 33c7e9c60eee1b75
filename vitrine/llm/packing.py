"""Packing documents into token sequences of a fixed length.

Documents become token pieces (only texts longer than a sequence are cut), and
pieces of the same length are interchangeable, so the packing is planned on the
histogram of lengths alone, whose size does not depend on the corpus:

1. patterns of up to three pieces that fill a sequence are enumerated over length
   classes (lengths rounded up), and non-negative least squares fits how often each
   pattern repeats to the histogram;
2. the repeats are rounded down, so no pattern asks for pieces that don't exist;
3. what is left, longest first, goes where it fits best: into the gaps that the
   patterns leave or into new sequences.

The plan gives every length a list of rank ranges with the sequence and offset they
start at. Spark numbers the pieces of each length, in buckets so that a very common
length is not numbered by one task, and looks their places up.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import add_columns, stored
from vitrine.llm.wordpieces import word_ids

#: Pieces of one length that one task numbers, about.
PIECES_AT_ONCE = 50_000


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, most: int, text: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``most`` tokens: the columns of ``docs`` but the
    text, then ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids`` (little-endian unsigned 32-bit). A document is its text's ids and
    ``end_id``; a null or empty text is ``end_id`` alone."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def task():
        table = word_ids(shipped.value)

        def work(texts):
            every = []
            for one in texts:
                ids = table.of_text(one) + end
                cut = [ids[i : i + 4 * most] for i in range(0, len(ids), 4 * most)]
                every.append([(i, i * most, len(c) // 4, zlib.crc32(c), c if keep_ids else None) for i, c in enumerate(cut)])
            return (every,)

        return work

    fields = "piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:binary"
    made = add_columns(docs, [text], f"_pieces array<struct<{fields}>>", task)
    names = ["piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    kept = [c for c in docs.columns if c not in (text, *names)]
    return made.select(*kept, F.explode("_pieces").alias("_p")).select(*kept, *[f"_p.{c}" for c in names])


def least_squares_from_zero(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest |a x - b|, by active sets."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    gram, target = a.T @ a, a.T @ b
    slack = 1e-9 * max(1.0, np.abs(target).max(initial=0))
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, -np.inf, target - gram @ x)
        if gain.max() <= slack:
            break
        free[gain.argmax()] = True
        while True:
            on = np.flatnonzero(free)
            wanted = np.linalg.lstsq(gram[np.ix_(on, on)], target[on], rcond=None)[0]
            if wanted.min() > 0:
                x[:] = 0
                x[on] = wanted
                break
            bad = wanted <= 0
            step = np.min(x[on][bad] / np.maximum(x[on][bad] - wanted[bad], 1e-300))
            x[on] += step * (wanted - x[on])
            free[on[(x[on] <= 1e-12) & bad]] = False
            x[~free] = 0
            if not free.any():
                break
    return x


def plan_packing(histogram: dict[int, int], most: int, classes: int = 128) -> list[tuple[int, int, int, int, int]]:
    """Places for the pieces of a length histogram: rows (length, first rank, last rank
    exclusive, sequence of the first rank, offset); one sequence on for each rank."""
    left = Counter({length: n for length, n in histogram.items() if n})
    runs: list[tuple[tuple[int, ...], int]] = []  # the lengths in a sequence, how many such sequences
    width = -(-most // classes)
    full = -(-most // width) if most % width == 0 else most // width
    if full >= 1 and left:
        runs = _pattern_runs(left, width, full)
    return _places(_best_fit(runs, left, most))


def _pattern_runs(left: Counter, width: int, full: int) -> list[tuple[tuple[int, ...], int]]:
    """Fitted patterns as runs of equal sequences; takes their pieces from ``left``."""
    members = defaultdict(list)
    for length in sorted(left):
        if -(-length // width) <= full:
            members[-(-length // width)].append(length)
    patterns = [p for i in members for j in [0, *members] if j <= i for k in [full - i - j] if 0 <= k <= j and (k in members or k == 0) for p in [[c for c in (i, j, k) if c]]]
    if not patterns:
        return []
    row = {c: n for n, c in enumerate(members)}
    uses = np.zeros((len(row), len(patterns)))
    for n, pattern in enumerate(patterns):
        for c in pattern:
            uses[row[c], n] += 1
    wanted = np.array([sum(left[length] for length in members[c]) for c in row], float)
    repeats = np.floor(least_squares_from_zero(uses, wanted) + 1e-6).astype(int)
    runs = []
    for n in np.argsort(-repeats, kind="stable"):
        pattern = patterns[n]
        there = min(sum(left[length] for length in members[c]) // pattern.count(c) for c in pattern)
        todo = min(int(repeats[n]), there)
        while todo:
            taken: list[int] = []
            for c in pattern:  # the longest of a class first, so that gaps are small
                taken.append(next(length for length in reversed(members[c]) if left[length] > taken.count(length)))
            run = min(todo, *(left[length] // taken.count(length) for length in taken))
            for length in taken:
                left[length] -= run
            runs.append((tuple(taken), run))
            todo -= run
    return runs


def _best_fit(runs: list[tuple[tuple[int, ...], int]], left: Counter, most: int) -> list[tuple[tuple[int, ...], int]]:
    """Puts what is ``left`` into the fullest sequences that have room, longest first."""
    gaps: dict[int, list] = defaultdict(list)
    for lengths, n in runs:
        gaps[most - sum(lengths)].append((lengths, n))
    open_gaps = sorted(gaps)
    for length in sorted((k for k, n in left.items() if n), reverse=True):
        todo = left[length]
        while todo:
            at = bisect.bisect_left(open_gaps, length)
            if at == len(open_gaps):
                each = most // length
                lengths, n, gap = (), todo if each == 1 else max(1, todo // each), most
                fits = min(each, todo)
            else:
                gap = open_gaps[at]
                lengths, n = gaps[gap].pop()
                if not gaps[gap]:
                    del open_gaps[at]
                fits = min(gap // length, todo)
                if fits * n > todo:  # only some of these sequences get as many
                    some = max(1, todo // fits)
                    if n > some:
                        _open(gaps, open_gaps, gap, (lengths, n - some))
                    n = some
            _open(gaps, open_gaps, gap - fits * length, (lengths + (length,) * fits, n))
            todo -= fits * n
    return [run for same in gaps.values() for run in same]


def _open(gaps: dict[int, list], open_gaps: list[int], gap: int, run: tuple[tuple[int, ...], int]) -> None:
    if not gaps[gap]:
        bisect.insort(open_gaps, gap)
    gaps[gap].append(run)


def _places(runs: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    ranks: Counter = Counter()
    places, sequence = [], 0
    for lengths, n in runs:
        offset = 0
        for length in lengths:
            places.append((length, ranks[length], ranks[length] + n, sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    return places


def pack(pieces: DataFrame, most: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each row lies in sequences of
    at most ``most`` tokens, without gaps.

    ``pieces`` has a ``length`` from 1 to ``most`` in each row and must read the same
    each time (a stored table); ``order`` names columns that number equal lengths.
    An empty table gives an empty table. The driver sees the histogram of lengths,
    ``most`` rows at the most, and returns a plan bounded by it.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    common = [(length, n // PIECES_AT_ONCE + 1) for length, n in histogram.items() if n > PIECES_AT_ONCE]
    buckets = F.broadcast(spark.createDataFrame(common, "length bigint, _buckets bigint"))
    bucket = F.pmod(F.xxhash64(*order), F.coalesce("_buckets", F.lit(1)))
    dealt = pieces.join(buckets, "length", "left").withColumn("_bucket", bucket).drop("_buckets")
    counts = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    places = spark.createDataFrame(
        plan_packing(histogram, most), "_length bigint, _from bigint, _to bigint, _sequence bigint, offset bigint"
    )
    within = Window.partitionBy("length", "_bucket").orderBy(*order)
    ranked = dealt.withColumn("_nth", F.row_number().over(within) - 1).join(firsts, ["length", "_bucket"])
    rank = F.col("_first") + F.col("_nth")
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (rank >= F.col("_from")) & (rank < F.col("_to")))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, (F.col("_sequence") + rank - F.col("_from")).alias("sequence_id"), places["offset"])


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, most: int = 4096, key: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """The token pieces of ``docs`` (``key`` and ``text``) with their places in packed
    sequences; see ``token_pieces`` and ``pack``. Repeated rows are packed as often as
    they come."""
    pieces = stored(token_pieces(docs.select(key, "text"), tokenizer_json, end_id, most, keep_ids=keep_ids), "token-pieces")
    return pack(pieces, most, [key, "piece", "ids_crc32"])
