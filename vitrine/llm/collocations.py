"""Phrases whose words stand together more often than chance would have it.

Phrase counts are kept in weighted acyclic automata over words: each path from the root is
a sequence of words, its weight how often the sequence was seen. A Spark task sorts the
word sequences of some megabytes of text and builds an automaton from them, each sequence
adding only the words by which it differs from the one before. Automata are cut into
ranges by their first words. All pieces of a range meet in one task, which adds them up; the
count of a phrase is then the sum over the range of paths that start with it.

Pairs of words are counted first. A longer phrase can only be frequent if all its pairs are,
so the second count follows a path only as far as its pairs are frequent, by a bitmap of
fixed size. With more frequent pairs the bitmap stops fewer paths, but never a right one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import stored

#: Bytes of text that one automaton is built from.
TEXT_AT_ONCE = 8 << 20
#: Nodes that the merging task holds at least before it adds them up.
NODES_AT_ONCE = 2_000_000
#: Bits of the table of frequent pairs: 8 MB.
PAIR_BITS = 1 << 26

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLDED = bytes.maketrans(_UPPER + _BREAKS + b"\t", _LOWER + b"\n" * len(_BREAKS) + b" ")
_PIECE = "words binary, levels binary, labels binary, weights binary"


class Numbered(dict):
    """Word to its number, from 1 in order of arrival; 0 stands for the end of a path."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


class Automaton:
    """Sorted distinct ``paths`` (a row of word numbers each, filled up with 0) with their
    ``weights``, and the ``words`` by number (from 1)."""

    def __init__(self, words: list[bytes], paths: np.ndarray, weights: np.ndarray):
        order = np.lexsort(paths.T[::-1]) if len(paths) else np.arange(0)
        paths, weights = paths[order], weights[order]
        first = np.ones(len(paths), bool)
        first[1:] = (paths[1:] != paths[:-1]).any(1)
        starts = np.flatnonzero(first)
        self.words, self.paths = words, paths[starts]
        self.weights = np.add.reduceat(weights, starts) if len(starts) else weights

    def new_from(self) -> np.ndarray:
        """For each path and level, whether the path leaves the one before it there or earlier."""
        new = np.ones(self.paths.shape, bool)
        new[1:] = np.logical_or.accumulate(self.paths[1:] != self.paths[:-1], axis=1)
        return new

    def packed(self) -> tuple[bytes, bytes, bytes, bytes]:
        """Words and, for each node in order of the sorted paths, level, label and weight. A
        path adds the nodes by which it differs from the one before; the last has its weight."""
        used, labels = np.unique(self.paths, return_inverse=True)
        labels = labels.reshape(self.paths.shape) + (0 if len(used) and used[0] == 0 else 1)
        nodes = self.new_from() & (self.paths > 0)
        levels = np.nonzero(nodes)[1]
        weights = np.zeros(len(levels), np.int64)
        weights[np.cumsum(nodes.sum(1)) - 1] = self.weights
        words = b" ".join(self.words[i - 1] for i in used if i)
        return words, levels.astype("u1").tobytes(), _narrow(labels[nodes]), _narrow(weights)

    @classmethod
    def union(cls, pieces: list[tuple[bytes, bytes, bytes, bytes]], depth: int) -> Automaton:
        """The sum of packed automata."""
        numbers, paths, weights = Numbered(), [], []
        for words, levels, labels, counts in pieces:
            own = np.array([0, *map(numbers.__getitem__, words.split(b" "))], np.int64)
            level = np.frombuffer(levels, "u1")
            label, count = own[_wide(labels, len(level))], _wide(counts, len(level))
            ends = np.flatnonzero(count)
            path = np.zeros((len(ends), depth), np.int64)
            for at in range(depth):  # the last node of each level up to the end of the path
                last = np.maximum.accumulate(np.where(level == at, np.arange(len(level)), 0))
                path[:, at] = np.where(level[ends] >= at, label[last[ends]], 0)
            paths.append(path)
            weights.append(count[ends])
        return cls(list(numbers), np.concatenate(paths), np.concatenate(weights))

    def frequent(self, least: int, shortest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from ``shortest``, the word numbers of the phrases that ``least`` or
        more paths start with, and these counts."""
        new = self.new_from()
        for length in range(shortest, self.paths.shape[1] + 1):
            starts = np.flatnonzero(new[:, length - 1])
            counts = np.add.reduceat(self.weights, starts) if len(starts) else np.zeros(0, np.int64)
            keep = (counts >= least) & (self.paths[starts, length - 1] > 0)
            yield length, self.paths[starts[keep], :length], counts[keep]


def _narrow(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _wide(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // max(1, n) or 1}").astype(np.int64)


def _mixed(hashes: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """One unsigned hash of several, in which their order counts."""
    for other in more:
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + other
    return hashes ^ (hashes >> np.uint64(32))


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.array([0, *(xxhash.xxh64_intdigest(w, seed) for w in words)], np.uint64)


def _text_paths(text: bytes, lang: str, shortest: int, longest: int, pairs: np.ndarray | None, ranges: int) -> Iterator[tuple[int, Automaton]]:
    """The automata of one stretch of text, cut into ranges by the first ``shortest`` words."""
    numbers = Numbered()
    words = [w for w in text.translate(_FOLDED).replace(b"\n", b" \n ").split(b" ") if w]
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    ids[ids == numbers.get(b"\n", -1)] = 0
    vocabulary = list(numbers)
    hashes = _word_hashes(lang, vocabulary)
    padded = np.concatenate((ids, np.zeros(longest, np.int64)))
    if pairs is not None:
        bit = _mixed(hashes[padded[:-1]], hashes[padded[1:]]) % np.uint64(PAIR_BITS)
        follows = pairs[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
    paths = np.zeros((len(ids), longest), np.int64)
    paths[:, 0] = ids
    for at in range(1, longest):
        going = paths[:, at - 1] > 0
        if pairs is not None:
            going &= follows[at - 1 : at - 1 + len(ids)]
        paths[:, at] = np.where(going, padded[at : at + len(ids)], 0)
    paths = paths[paths[:, shortest - 1] > 0]
    part = (_mixed(*(hashes[paths[:, i]] for i in range(shortest))) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    paths, part = paths[order], part[order]
    edges = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(edges, np.append(edges, len(part))[1:], strict=True):
        yield int(part[start]), Automaton(vocabulary, paths[start:end], np.ones(end - start, np.int64))


def _stretches(text: bytes) -> Iterator[bytes]:
    """``text`` cut at line ends into stretches of about ``TEXT_AT_ONCE``."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + TEXT_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end + 1


def phrase_counts(texts: DataFrame, shortest: int, longest: int, least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``words``, ``phrase``, ``n`` of the phrases of ``shortest`` to ``longest`` words that
    come ``least`` times or more in ``texts`` (``lang``, ``text``); ``bit`` is the place of a pair in
    the bitmap ``pairs``. Counting from single words, rows with ``words`` 0 add up to all words."""
    spark = texts.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shipped = spark.sparkContext.broadcast(pairs)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def made() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                for text in _stretches(b"\n".join(parts)):
                    rows = [(part, lang, *a.packed()) for part, a in _text_paths(text, lang, shortest, longest, shipped.value, ranges)]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), pa.string(), *[pa.binary()] * 4], strict=True)],
                            names=["part", "lang", "words", "levels", "labels", "weights"],
                        )
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.setdefault(lang, []).append(text.as_py())
                size += len(held[lang][-1])
                if size >= TEXT_AT_ONCE:
                    yield from made()
                    size = 0
        yield from made()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, pieces, held, room = None, [], 0, NODES_AT_ONCE

        def found() -> Iterator[pa.RecordBatch]:
            if not pieces:
                return
            lang, whole = place[1], Automaton.union(pieces, longest)
            hashes = _word_hashes(lang, whole.words)
            if shortest == 1:
                yield batch_of(lang, 0, [""], [int(whole.weights.sum())], [None])
            for length, paths, counts in whole.frequent(least, shortest):
                phrases = [b" ".join(whole.words[i - 1] for i in path).decode() for path in paths.tolist()]
                bits = (_mixed(hashes[paths[:, 0]], hashes[paths[:, 1]]) % np.uint64(PAIR_BITS)).tolist() if length == 2 else [None] * len(phrases)
                yield batch_of(lang, length, phrases, counts.tolist(), bits)

        def batch_of(lang, length, phrases, counts, bits) -> pa.RecordBatch:
            columns = [pa.array([lang] * len(phrases), pa.string()), pa.array([length] * len(phrases), pa.int32())]
            columns += [pa.array(phrases, pa.string()), pa.array(counts, pa.int64()), pa.array(bits, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "n", "bit"])

        for batch in batches:
            for part, lang, *piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (part, lang) != place:
                    yield from found()
                    place, pieces, held, room = (part, lang), [], 0, NODES_AT_ONCE
                pieces.append(piece)
                held += len(piece[1])
                if held > room:
                    pieces = [Automaton.union(pieces, longest).packed()]
                    held = len(pieces[0][1])
                    room = max(NODES_AT_ONCE, 2 * held)
        yield from found()

    built = texts.mapInArrow(build, f"part int, lang string, {_PIECE}")
    dealt = built.repartition("part").sortWithinPartitions("part", "lang")
    return dealt.mapInArrow(merge, "lang string, words int, phrase string, n bigint, bit bigint")


def pair_bitmap(counts: DataFrame) -> np.ndarray:
    """The frequent pairs of ``counts`` as a bitmap of ``PAIR_BITS`` bits."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 32).cast("int"))
    words = counts.where("words = 2").groupBy(F.floor(F.col("bit") / 32).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    bitmap = np.zeros(PAIR_BITS // 32, "<u4")
    found = words.toPandas()
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view("u1")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 5, least: int = 100, first: int = 2000) -> DataFrame:
    """The ``first`` highest-scored phrases of each language: ``lang``, ``rank`` (from 1), ``phrase``,
    ``a`` (its count), ``l``, ``r`` (the counts of its two parts), ``n`` (all words), ``score``.

    Phrases have 2 to ``longest`` words, come ``least`` times or more and don't run across
    punctuation or line ends. The score is 1000 a n / (l r), rounded down, for the cut into
    two parts that makes it lowest (of equal ones the first). A phrase that never stands
    outside a longer one is left out. Letters A to Z are lower-cased. Null and empty texts
    have no words, a null language is ``und``; repeated rows count as often as they come; an
    empty table gives an empty one.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    short = stored(phrase_counts(texts, 1, 2, least), "pair-counts")
    long = stored(phrase_counts(texts, 3, longest, least, pair_bitmap(short)), "phrase-counts") if longest > 2 else short.limit(0)
    counts = short.union(long).drop("bit")
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring_index(phrase, ' ', k - words)"))
    parts = counts.where("words > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    wide = "cast({} as decimal(19, 0))"
    score = F.expr(f"({wide.format('1000 * a')} * {wide.format('n')}) div ({wide.format('l')} * {wide.format('r')})")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase inside any longer one of the same count is also inside one that is a single word longer.
    longer = phrases.where("words > 2")
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    covered = longer.select("lang", inner.alias("phrase"), "a").distinct()
    left = lowest.join(covered, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
