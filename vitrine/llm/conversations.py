"""Repair of conversations whose turns are out of order or damaged.

A well-formed conversation is an optional system turn, then turns of user and assistant in
alternation, the assistant last. The cheapest edits that lead there are found by dynamic
programming over the turns: which role came last is all that matters for the next turn.

Spark deals the turns by conversation and sorts them by turn; a task reads them as a
stream, whatever batches they arrive in, and carries the cheapest way to each last role on.
For each turn it keeps one number that says where these ways came from. Turns and numbers
of a very long conversation are spilled to the task's own temporary files, so memory
doesn't grow with its length.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Items that a task holds in memory for one conversation.
ITEMS_AT_ONCE = 20_000

#: Last roles: none yet, system, user, assistant. What an added or renamed turn leads to from each.
_NEXT = (2, 2, 3, 2)
#: Last roles after which a conversation may end.
_ENDS = (0, 3)
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
_ROLES = {2: "user", 3: "assistant"}
_GOOD_PAIRS = ("su", "ua", "au")


class Spill:
    """A list that is only appended to and read from either end, kept on disk beyond
    ``ITEMS_AT_ONCE`` items."""

    def __init__(self):
        self.recent, self.file, self.starts = [], None, []

    def append(self, item) -> None:
        self.recent.append(item)
        if len(self.recent) >= ITEMS_AT_ONCE:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.tell())
            pickle.dump(self.recent, self.file)
            self.recent = []

    def _stored(self, starts: list[int]) -> Iterator[list]:
        for start in starts:
            self.file.seek(start)
            yield pickle.load(self.file)

    def __iter__(self) -> Iterator:
        for items in self._stored(self.starts):
            yield from items
        yield from self.recent

    def __reversed__(self) -> Iterator:
        yield from reversed(self.recent)
        for items in self._stored(self.starts[::-1]):
            yield from reversed(items)


def _ways(last: int, initial: str, delete: bool, extra: int) -> Iterator[tuple[str, int, int]]:
    """Edits from one turn to the next: letters (up to two added turns, then what becomes of
    the turn), the last role they lead to, and their cost."""
    for added in range(3):
        yield "I" * added + "D", last, 2 * added + _COSTS["D"]
        if not delete:
            yield "I" * added + "R", _NEXT[last], 2 * added + _COSTS["R"] + extra
            if (last, initial) in _KEPT:
                yield "I" * added + "K", _KEPT[last, initial], 2 * added + extra
        last = _NEXT[last]


#: Every step that has been worked out: for each way, the place of the way it continues and its letters.
_STEPS: list[list[tuple[int, str]]] = []


@functools.cache
def _step(front: tuple[tuple[int, int], ...], initial: str, delete: bool, extra: int) -> tuple[tuple[tuple[int, int], ...], int, int]:
    """The next front, the cost that all its ways share, and the number of the step.

    A front holds the last role and cost of the cheapest way to each last role, in the order
    of their letters. Of equally cheap ways the one with the lesser letters stays; as no
    way's letters begin another's, the order of the ways so far decides first.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for place, (last, cost) in enumerate(front):
        for letters, then, more in _ways(last, initial, delete, extra):
            best[then] = min(best.get(then, (1 << 60, 0, "")), (cost + more, place, letters))
    ways = sorted((place, letters, then, cost) for then, (cost, place, letters) in best.items())
    shared = min(w[3] for w in ways)
    _STEPS.append([(place, letters) for place, letters, _, _ in ways])
    return tuple((then, cost - shared) for _, _, then, cost in ways), shared, len(_STEPS) - 1


class Conversation:
    """The turns of one conversation as they come, then its report and repaired turns."""

    def __init__(self, key):
        self.key, self.front, self.cost = key, ((0, 0),), 0
        self.turns, self.steps = Spill(), Spill()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first = self.last = self.before = None
        self.distinct = 0

    def add(self, turn: int | None, role: str, text: str, seen: bool, ends_well: bool | None) -> None:
        """``seen``: an earlier turn has the same role and text. ``ends_well``: whether the last
        visible character ends a sentence; null if there is none."""
        fault = "blank" if ends_well is None else "duplicate" if seen else None if ends_well else "truncated"
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.before is not None and self.before + initial not in _GOOD_PAIRS:
            self.faults["illegal"] += 1
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        kind = initial if initial in ("s", "u", "a") else ""
        self.front, cost, step = _step(self.front, kind, fault in ("blank", "duplicate"), int(fault == "truncated"))
        self.cost += cost
        self.turns.append((turn, role, text))
        self.steps.append(step)

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.distinct if self.distinct else 0

    def cheapest(self) -> tuple[int, str]:
        """The cost of the cheapest edits and their letters: Keep, Rename the role, Delete, Insert."""
        ends = []
        for place, (last, cost) in enumerate(self.front):
            for added in range(3):
                if last in _ENDS:
                    ends.append((cost, place, "I" * added))
                last, cost = _NEXT[last], cost + _COSTS["I"]
        cost, place, letters = min(ends)
        found = [letters]
        for step in reversed(self.steps):
            place, letters = _STEPS[step][place]
            found.append(letters)
        return self.cost + cost, "".join(reversed(found))

    def repaired(self, letters: str) -> Iterator[tuple[int | None, str, str, str]]:
        """Turn (null if added), role, text and edit of each turn that is left."""
        turns, last = iter(self.turns), 0
        for letter in letters:
            turn, role, text = (None, "", "") if letter == "I" else next(turns)
            if letter == "D":
                continue
            if letter == "K":
                last = _KEPT[last, role[:1]]
            else:
                last = _NEXT[last]
                role = _ROLES[last]
            yield turn, role, text, letter


def _report(found: Conversation) -> Iterator[tuple]:
    cost, letters = found.cheapest()
    digest = hashlib.sha256()
    for n, (_, role, text, _) in enumerate(found.repaired(letters)):
        digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
    yield found.key, found.gaps, *found.faults.values(), cost, letters, digest.hexdigest()


def _turns(found: Conversation) -> Iterator[tuple]:
    for place, row in enumerate(found.repaired(found.cheapest()[1])):
        yield found.key, place, *row


def _streamed(turns: DataFrame, key: str, columns: str, rows_of: Callable[[Conversation], Iterator[tuple]]) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    rows = turns.select(F.col(key).alias("key"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    earlier = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = (
        rows.repartition("key")
        .withColumn("seen", F.row_number().over(earlier) > 1)  # a second sort, but no second shuffle
        .withColumn("ends_well", F.when(last != "", last.isin(".", "!", "?")))
        .sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text", "seen")
    )
    schema = f"`{key}` {turns.schema[key].dataType.simpleString()}, {columns}"

    kinds = to_arrow_schema(StructType.fromDDL(schema))
    names = kinds.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, made = None, []

        def batch() -> pa.RecordBatch:
            filled = pa.RecordBatch.from_pydict({n: c for n, c in zip(names, zip(*made, strict=True), strict=True)}, schema=kinds)
            made.clear()
            return filled

        for whole in batches:
            for row in zip(*(c.to_pylist() for c in whole.columns), strict=True):
                if now is None or row[0] != now.key:
                    for one in rows_of(now) if now else ():
                        made.append(one)
                        if len(made) >= ITEMS_AT_ONCE:
                            yield batch()
                    now = Conversation(row[0])
                now.add(*row[1:])
        for one in rows_of(now) if now else ():
            made.append(one)
            if len(made) >= ITEMS_AT_ONCE:
                yield batch()
        if made:
            yield batch()

    return marked.mapInArrow(run, schema)


def conversation_reports(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (``key``, ``turn``, ``role``, ``text``).

    ``gaps``: turn numbers missing between the first and the last. ``blank``, ``duplicate``,
    ``truncated``: turns with this as their first fault, being without visible text, equal in
    role and text to an earlier turn, or not ending a sentence. ``illegal``: neighbours whose
    roles can't follow each other. ``cost``, ``audit``: the cheapest repair, a letter for each
    edit: Keep (0), Rename to user or assistant (2), Delete (3, the only way for blank and
    duplicate turns), Insert an empty turn (2); a truncated turn that stays costs 1. Of equally
    cheap repairs the first in ASCII order counts. ``repaired_sha256``: of the repaired
    ``role:text`` lines.

    Turns go by number, null first, then by role and text. Null roles and texts count as
    empty, null keys as one conversation; extra columns are ignored; an empty table gives
    an empty one.
    """
    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    return _streamed(turns, key, f"{counts}, audit string, repaired_sha256 string", _report)


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The conversations of ``turns`` after the cheapest repair (see ``conversation_reports``):
    ``key``, ``place`` (from 0), ``turn`` (the old number; null if added), ``role``, ``text``, ``edit``."""
    return _streamed(turns, key, "place bigint, turn bigint, role string, text string, edit string", _turns)
