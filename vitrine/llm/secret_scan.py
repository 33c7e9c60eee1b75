"""Secrets in texts: strict patterns, and other strings that look drawn at random.

Assignments to telling names, access keys and long hexadecimal numbers are always reported.
Any other long unbroken string but a number is tested as what it could encode (hexadecimal,
base 32 or base 64):

* a battery asks whether its symbols could be random ones of that alphabet: a chi-squared
  test that all are equally common, a test of the runs in the upper and lower half of the
  alphabet, and the correlation of each symbol with the next;
* how many times likelier it is as random symbols than as ordinary text, by the pairs of
  symbols of the whole corpus, is its evidence. Evidence multiplies with each symbol, so a
  short string must be odder than a long one, and the more strings are tested, the more it
  takes: the Benjamini-Hochberg rule for such ratios keeps the expected share of ordinary
  strings among those reported below a limit.

Tests and evidence are computed where the text is; the driver sees counts of symbol pairs
and of evidence levels, two tables of fixed size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import add_columns

#: The kinds of span; the last one is what the tests add.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
_UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+")

#: What a string can encode: the symbols in order of value. The first that has all of its symbols counts.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
_OTHER = len(_SYMBOLS)
_NUMBERS = np.full(256, _OTHER, np.int64)
_NUMBERS[list(_SYMBOLS.encode())] = range(_OTHER)
#: Evidence is counted by its natural logarithm, rounded down and held within this.
_MOST_EVIDENCE = 500


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (place in ``KINDS``) and end of every strict match, in this order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(values: np.ndarray, size: int) -> float:
    """How well ``values`` (from 0 to ``size`` - 1) pass for random ones: the smallest
    p-value of the three tests, times three."""
    n = len(values)
    if n < 3 or size < 2:
        return 0.0
    chi = size / n * float((np.bincount(values, minlength=size) ** 2).sum()) - n
    uniform = _two_sided((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))
    upper = values >= size // 2
    high = int(upper.sum())
    low = n - high
    runs = 1 + int((upper[1:] != upper[:-1]).sum())
    mean = 2 * high * low / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    runs_test = _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    off = values - values.mean()
    total = float((off**2).sum())
    serial = _two_sided((float((off[1:] * off[:-1]).sum()) / total + 1 / n) * math.sqrt(n)) if total else 0.0
    return min(1.0, 3 * min(uniform, runs_test, serial))


def evidence(string: str, surprise: np.ndarray) -> tuple[int, float]:
    """The natural logarithm, rounded down, of how much likelier ``string`` is as random
    symbols than as ordinary text, and its ``randomness``. ``surprise`` holds -log p of each
    symbol after another. Text in capitals counts as ordinary too."""
    alphabet = next((a for a in ALPHABETS if set(string) <= set(a)), None)
    if alphabet is None or string.isdigit():
        return 0, 0.0

    def text_surprise(s: str) -> float:
        codes = _NUMBERS[np.frombuffer(s.encode(), np.uint8)]
        return float(surprise[np.concatenate(([_OTHER], codes[:-1])), codes].sum())

    log_odds = min(text_surprise(string), text_surprise(string.lower())) - len(string) * math.log(len(alphabet))
    places = np.zeros(128, np.int64)
    places[list(alphabet.encode())] = range(len(alphabet))
    return int(max(0, min(_MOST_EVIDENCE, log_odds))), randomness(places[np.frombuffer(string.encode(), np.uint8)], len(alphabet))


def candidates(text: str | None, surprise: np.ndarray, least_random: float) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and evidence of the strict matches and of every other long string. A
    string that fails the randomness tests has evidence 0."""
    if not text:
        return []
    strict = strict_spans(text)
    found, at = [(*s, _MOST_EVIDENCE) for s in strict], 0
    for m in _UNBROKEN.finditer(text):
        while at < len(strict) and strict[at][2] <= m.start():
            at += 1
        if not any(s[0] < m.end() and s[2] > m.start() for s in strict[at : at + 3]):
            log_odds, random = evidence(m[0], surprise)
            found.append((m.start(), 3, m.end(), log_odds if random >= least_random else 0))
    return sorted(found)


def symbol_surprise(docs: DataFrame, text: str = "text") -> np.ndarray:
    """-log p of each symbol after another over all texts: a square table over the symbols
    of ``ALPHABETS`` and one row and column for anything else."""
    size = _OTHER + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for one in batch.column(0):
                codes = _NUMBERS[np.frombuffer(one.as_buffer(), np.uint8)] if one.is_valid and len(one.as_buffer()) else []
                if len(codes) > 1:
                    pairs += np.bincount(codes[:-1] * size + codes[1:], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], names=["pair", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    table = np.ones(size * size)
    for row in counted.collect():
        table[row["pair"]] += row["n"]
    table = table.reshape(size, size)
    return np.log(table.sum(1, keepdims=True)) - np.log(table)


def least_evidence(levels: dict[int, int], share: float) -> int:
    """The lowest evidence at which at most ``share`` of the strings at or above it are
    expected to be ordinary, given how many strings have each level."""
    tested, above, best = sum(levels.values()), 0, _MOST_EVIDENCE + 1
    for level in sorted(levels, reverse=True):
        above += levels[level]
        if level > 0 and level >= math.log(tested / (above * share)):
            best = level
    return best


def find_secrets(docs: DataFrame, text: str = "text", share: float = 0.01, least_random: float = 0.001) -> DataFrame:
    """``docs`` with ``secrets``: the spans of each whole text, an array of (``start``, ``kind``,
    ``end``, ``strict``) by start and kind. Kinds are places in ``KINDS``, positions code
    points, the end exclusive.

    ``share``: the expected part of ordinary strings among the spans of the last kind.
    ``least_random``: strings below this ``randomness`` aren't reported. Null and empty
    texts have no spans; repeated rows stay; an empty table gives an empty one. A column
    named ``secrets`` is replaced.
    """
    surprise = symbol_surprise(docs, text)

    def task():
        names = ("start", "kind", "end", "evidence")
        return lambda texts: ([[dict(zip(names, c, strict=True)) for c in candidates(t, surprise, least_random)] for t in texts],)

    fields = "array<struct<start:int,kind:int,end:int,evidence:int>>"
    tested = add_columns(docs.select(text), [text], f"_found {fields}", task).select(F.explode("_found").alias("f")).where("f.kind = 3")
    levels = {r["evidence"]: r["count"] for r in tested.groupBy("f.evidence").count().collect()}
    least = least_evidence(levels, share)
    found = add_columns(docs, [text], f"_found {fields}", task)
    taken = F.filter("_found", lambda f: (f["kind"] < 3) | (f["evidence"] >= least))
    spans = F.transform(taken, lambda f: F.struct(f["start"], f["kind"], f["end"], (f["kind"] < 3).alias("strict")))
    return found.select(*[c for c in docs.columns if c != "secrets"], spans.alias("secrets"))
