"""Factorization machines fitted in passes over a table.

A pass sums, for each parameter, the gradient and the curvature of the log loss in Arrow
tasks; the driver, which holds the parameter table alone, moves every parameter by their
ratio. Each parameter is held near a starting value by a precision. In a first fit these
are zero and a fixed one, so rare ids stay close to the average; in a later update they are
the parameters and the curvature of all that was learned before, so well-known ids move
little. Several models can learn in the same passes, each from other rows or with another
precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vitrine.operators.embed import FACTORS
from vitrine.operators.sums import matrix_sums
from vitrine.sources.tables import collect_bounded

#: The parameter table must fit on the driver and in each task: about 150 bytes a row.
MOST_PARAMETERS = 2_000_000

#: How strongly weights and factors of a first fit are held at their start.
PRECISION = 10.0


@dataclass(frozen=True)
class Machine:
    """Parameters of one or more models over the same ids. Slot 0 is the bias; then come the
    sorted ``ids`` of each field and one slot for each ``numeric`` field. ``value`` (model, slot,
    1 + factors) holds the weight and the factors, ``start`` and ``precision`` what holds them."""

    ids: dict[str, np.ndarray]
    numeric: tuple[str, ...]
    value: np.ndarray
    start: np.ndarray
    precision: np.ndarray

    @property
    def inputs(self) -> list[str]:
        """The columns that a row needs: codes (-1 for null) and numbers."""
        return [*(f"code_{f}" for f in self.ids), *(f"x_{f}" for f in self.numeric)]

    def places(self, arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Slot and value of each field in each row; unknown ids have the value 0."""
        slots, values, offset = [], [], 1
        for known, codes in zip(self.ids.values(), arrays, strict=False):
            at = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
            hit = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            slots.append(np.where(hit, offset + at, 0))
            values.append(hit.astype(float))
            offset += len(known)
        for numbers in arrays[len(self.ids) :]:
            slots.append(np.full(len(numbers), offset))
            values.append(numbers)
            offset += 1
        return np.column_stack(slots), np.column_stack(values)

    def logits(self, model: int, slots: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The logit of each row, its factors times values, and their sums."""
        value = self.value[model]
        parts = value[slots, 1:] * values[:, :, None]
        total = parts.sum(axis=1)
        pairs = (total**2).sum(axis=1) - (parts**2).sum(axis=(1, 2))
        return value[0, 0] + (value[slots, 0] * values).sum(axis=1) + pairs / 2, parts, total

    def learned(self, curvature: np.ndarray) -> Machine:
        """The machine as the start of later updates."""
        return replace(self, start=self.value, precision=self.precision + curvature)

    def unfitted(self, sizes: Sequence[int], seed: int = 7) -> Machine:
        """Models that know nothing but the ids: zero weights, and for each model so many random
        factors of about 0.01, the others zero and thus never learned."""
        value = np.zeros(self.value.shape)
        draws = np.random.default_rng(seed).normal(0, 0.01, value.shape[1:])
        for own, size in zip(value, sizes, strict=True):
            own[1:, 1 : 1 + size] = draws[1:, 1 : 1 + size]
        return replace(self, value=value)

    def with_ids(self, ids: dict[str, np.ndarray]) -> Machine:
        """The machine with rows for new ids, which begin at zero."""
        every = {f: np.union1d(known, ids.get(f, known)).astype(np.int64) for f, known in self.ids.items()}
        old = np.concatenate([[0], *(_offset(every, f) + np.searchsorted(every[f], known) for f, known in self.ids.items()), _offset(every) + np.arange(len(self.numeric))])
        shape = (len(self.value), _offset(every) + len(self.numeric), self.value.shape[2])

        def grown(filled: np.ndarray, fill: float) -> np.ndarray:
            out = np.full(shape, float(fill))
            out[:, old.astype(int)] = filled
            return out

        return Machine(every, self.numeric, grown(self.value, 0), grown(self.start, 0), grown(self.precision, PRECISION))

    def table(self, spark: SparkSession, model: int = 0) -> DataFrame:
        """Parameter rows ``field``, ``id``, ``w``, ``v``, and ``precision`` for later updates."""
        fields = [("bias", np.zeros(1, int)), *self.ids.items(), *((f, np.zeros(1, int)) for f in self.numeric)]
        value = self.value[model]
        columns = {
            "field": pa.array([f for f, ids in fields for _ in ids]),
            "id": pa.array(np.concatenate([ids for _, ids in fields]).astype(np.int64)),
            "w": pa.array(value[:, 0]),
            "v": pa.array([[], *value[1:, 1:].tolist()], pa.list_(pa.float64())),
            "precision": pa.array(self.precision[model].tolist(), pa.list_(pa.float64())),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, rows: DataFrame, fields: Sequence[str], numeric: Sequence[str] = ()) -> Machine:
        """The machine that ``table`` wrote."""
        found = {(r["field"], r["id"]): r for r in collect_bounded(rows, MOST_PARAMETERS, "the parameter table")}
        ids = {f: np.array(sorted(i for g, i in found if g == f), np.int64) for f in fields}
        order = [("bias", 0), *((f, i) for f in fields for i in ids[f].tolist()), *((f, 0) for f in numeric)]
        width = len(found["bias", 0]["precision"])
        value = np.array([[[found[k]["w"], *(found[k]["v"] or [0.0] * (width - 1))] for k in order]])
        return cls(ids, tuple(numeric), value, value, np.array([[found[k]["precision"] for k in order]]))


def _offset(ids: dict[str, np.ndarray], field: str | None = None) -> int:
    offset = 1
    for name, known in ids.items():
        if name == field:
            break
        offset += len(known)
    return offset


def _small_factors(ids: np.ndarray, seed: int) -> np.ndarray:
    """Numbers of about 0.05 that depend on the id alone, not on which others there are."""
    x = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, FACTORS + 1, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + np.uint64(seed)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(32))).astype(float) / 2.0**64 - 0.5) * 0.17


def known_ids(rows: DataFrame, fields: Sequence[str]) -> dict[str, np.ndarray]:
    """The sorted distinct codes of each field in ``rows``, null left out."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"code_{f}").cast("bigint").alias("id")) for f in fields]))
    found = rows.select(each.alias("_c")).select("_c.*").where("id is not null and id <> -1").distinct()
    pairs = collect_bounded(found, MOST_PARAMETERS, "the set of ids to learn")
    return {f: np.array(sorted(r["id"] for r in pairs if r["field"] == f), np.int64) for f in fields}


def tallied(rows: DataFrame, inputs: Sequence[str], parts: dict[str, str]) -> DataFrame:
    """``rows`` (see ``ready_rows``) with those that are alike in all ``inputs`` as one, which a
    model learns the same from.

    For each name in ``parts`` and its SQL condition, ``_weight_{name}`` is the total weight and
    ``_label_{name}`` the mean label of the rows that fulfil it. Rows are dealt by the order
    of their inputs, so a task meets few of the ids of the first one."""
    sums = []
    for name, condition in parts.items():
        weight = F.when(F.expr(condition), F.col("_weight")).otherwise(0.0)
        sums += [F.sum(weight).alias(f"_weight_{name}"), F.sum(weight * F.col("_label")).alias(f"_label_{name}")]
    means = {f"_label_{n}": F.when(F.col(f"_weight_{n}") > 0, F.col(f"_label_{n}") / F.col(f"_weight_{n}")).otherwise(0.0) for n in parts}
    return rows.groupBy(*inputs).agg(*sums).withColumns(means).repartitionByRange(*inputs)


def tally(name: object) -> tuple[str, str]:
    """The label and weight columns that ``tallied`` made for a part."""
    return f"_label_{name}", f"_weight_{name}"


def first_fit(data: DataFrame, fields: Sequence[str], numeric: Sequence[str] = (), learned: str = "true", rated: tuple[str, str] = ("_label", "_weight"), **options) -> Machine:
    """A new machine for the ids of the rows of ``data`` that the SQL condition ``learned`` picks,
    and for their mean label by the label and weight columns ``rated``; ``options`` go to
    ``new_machine``."""
    rows = data.where(learned)
    label, weight = rated
    rate = rows.agg(F.try_divide(F.sum(F.col(label) * F.col(weight)), F.sum(weight))).first()[0]
    return new_machine(known_ids(rows, fields), numeric, rate=0.5 if rate is None else rate, **options)


def scored(rows: DataFrame, machine: Machine, keep: Sequence[str], name: str, model: str | None = None) -> DataFrame:
    """The columns ``keep`` of ``rows`` and the probability ``name`` (double) by the machine, or by
    the one of its models whose number stands in the column ``model``."""
    shipped = rows.sparkSession.sparkContext.broadcast(machine)
    inputs = [*machine.inputs, *([model] if model else [])]
    data = rows.select(*keep, *[F.col(c).alias(f"_in{i}") for i, c in enumerate(inputs)])
    kept = data.select(*keep).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            arrays = [batch.column(f"_in{i}").to_numpy(zero_copy_only=False) for i in range(len(inputs))]
            slots, values = known.places(arrays[: len(known.inputs)])
            number = arrays[-1] if model else np.zeros(len(slots), int)
            logit = np.zeros(len(slots))
            for m in np.unique(number):
                own = number == m
                logit[own] = known.logits(int(m), slots[own], values[own])[0]
            made = pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), made], names=[*keep, name])

    return data.mapInArrow(run, StructType([*kept.fields, StructField(name, DoubleType())]))


def new_machine(ids: dict[str, np.ndarray], numeric: Sequence[str] = (), models: int = 1, precision: Sequence[float] = (), rate: float = 0.5, seed: int = 7) -> Machine:
    """A machine that knows nothing yet but the ``rate`` of positive labels: small random
    factors, held at zero."""
    shape = (models, _offset(ids) + len(numeric), 1 + FACTORS)
    value = np.zeros(shape)
    for n, (field, known) in enumerate([*ids.items(), *((f, np.zeros(1, np.int64)) for f in numeric)]):
        own = slice(_offset(ids, field) if field in ids else shape[1] - len(numeric) + n - len(ids), None)
        value[:, own][:, : len(known), 1:] = _small_factors(known, seed + n)
    rate = min(max(rate, 1e-4), 1 - 1e-4)
    value[:, 0, 0] = np.log(rate / (1 - rate))
    start = np.zeros(shape)
    start[:, 0, 0] = value[:, 0, 0]
    held = np.ones(shape) * np.asarray(precision or [PRECISION] * models)[:, None, None]
    held[:, 0, 0] = 1e-3
    held[:, :, 1:] *= 2
    return Machine(dict(ids), tuple(numeric), value, start, held)


def ready_rows(rows: DataFrame, fields: Sequence[str], label: str, weight: str | None = None) -> DataFrame:
    """``rows`` with what ``fit`` reads: codes without nulls, ``_label`` and ``_weight``."""
    codes = {f"code_{f}": F.coalesce(F.col(f"code_{f}").cast("bigint"), F.lit(-1)) for f in fields}
    return rows.withColumns({**codes, "_label": F.col(label).cast("double"), "_weight": F.col(weight) if weight else F.lit(1.0)})


def _sums_by_slot(known: Machine, model: int, used: np.ndarray, codes: list[np.ndarray], numbers: list[np.ndarray], curved: bool) -> tuple[np.ndarray, Callable]:
    """The logit of each row, and a function from the rows' slopes and curvatures in the logit
    to those in the parameters of the slots ``used``. ``codes`` are places in ``used``, 0 for
    unknown ids; the slots of ``numbers`` are the last ones.

    A factor's slope in a row is the sum of the row's factors less its own, so sums over rows of
    the former are enough, and no table of rows, fields and factors is needed."""
    value = known.value[model][used]
    factors = value[:, 1:]
    table = np.column_stack([value[:, 0], (factors**2).sum(axis=1), factors])
    table[0] = 0
    rows = np.zeros((len(codes[0]), table.shape[1]))
    for places in codes:
        rows += table[places]
    for x, own in zip(numbers, table[len(table) - len(numbers) :], strict=True):
        rows += np.column_stack([x, x * x, *[x] * factors.shape[1]]) * own
    sums = np.ascontiguousarray(rows[:, 2:].T)
    logit = value[0, 0] + rows[:, 0] + ((sums**2).sum(axis=0) - rows[:, 1]) / 2

    def by_slot(off: np.ndarray, bend: np.ndarray) -> np.ndarray:
        def added(weights: np.ndarray) -> np.ndarray:
            return sum(np.bincount(places, weights, len(used)) for places in codes)

        width = value.shape[1]
        out = np.zeros((len(used), 2 * width))
        out[:, 0] = added(off)
        if curved:
            out[:, width] = added(bend)
        for k, total in enumerate(sums):
            own = factors[:, k]
            out[:, k + 1] = added(off * total) - own * out[:, 0]
            if curved:
                bent = bend * total
                out[:, width + k + 1] = np.maximum(0, added(bent * total) - 2 * own * added(bent) + own**2 * out[:, width])
        for slot, x in enumerate(numbers, len(used) - len(numbers)):
            slopes = np.vstack([x, x * (sums - x * factors[slot][:, None])])
            out[slot] = np.concatenate([slopes @ off, slopes**2 @ bend])
        out[0] = 0
        out[0, 0], out[0, width] = off.sum(), bend.sum()
        return out

    return logit, by_slot


def pass_sums(
    data: DataFrame, machine: Machine, learn: Sequence[tuple[str, str]] | None = None, check: tuple[str, str] | None = None, curved: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gradient and curvature of each parameter, and for each model the log loss of the rows
    it learns from and the mean one of those it is checked on.

    ``learn`` names the label and weight columns of each model (default: ``_label`` and
    ``_weight`` for all), ``check`` those of the check. Without ``curved`` only the bias and
    numeric fields have a curvature."""
    models, slots_of_model, width = machine.value.shape
    shipped = data.sparkSession.sparkContext.broadcast(replace(machine, start=machine.value[:0], precision=machine.value[:0]))
    learn = learn or [("_label", "_weight")] * models
    tallies = list(dict.fromkeys(c for pair in (*learn, *([check] if check else [])) for c in pair))

    def add(arrays: list[np.ndarray], total: np.ndarray) -> None:
        known = shipped.value
        n = len(known.inputs)
        slots, _ = known.places(arrays[:n])
        met = np.zeros(slots_of_model, bool)
        met[slots] = True
        met[0] = True
        met[slots_of_model - len(known.numeric) :] = True
        used, place = np.flatnonzero(met), np.cumsum(met) - 1
        codes = [place[slots[:, i]] for i in range(len(known.ids))]
        column = dict(zip(tallies, arrays[n:], strict=True))
        for model, (label, weight) in enumerate(learn):
            y, own = column[label], column[weight]
            if not check and not own.any():
                continue
            logit, by_slot = _sums_by_slot(known, model, used, codes, arrays[len(known.ids) : n], curved)
            soft = np.logaddexp(0, logit)
            out = total[model * (slots_of_model + 1) :][: slots_of_model + 1]
            out[-1, :2] += own @ (soft - y * logit), own.sum()
            if check:
                out[-1, 2:4] += column[check[1]] @ (soft - column[check[0]] * logit), column[check[1]].sum()
            p = np.exp(logit - soft)
            out[used] += by_slot(own * (p - y), own * p * (1 - p))

    total = matrix_sums(data, [*machine.inputs, *tallies], (models * (slots_of_model + 1), 2 * width), add).reshape(models, slots_of_model + 1, 2 * width)
    shipped.unpersist()
    return total[:, :-1, :width], total[:, :-1, width:], total[:, -1, 0], total[:, -1, 2] / np.maximum(1e-12, total[:, -1, 3])


def descend(data: DataFrame, machine: Machine, learn: tuple[str, str], steps: Sequence[float], decay: Sequence[float], passes: int = 40) -> Machine:
    """The machine after ``passes`` steps of Adam down the mean log loss, each model with its own
    step size and its own decay of the parameters, the share that they lose in each step."""
    rows = data.agg(F.sum(learn[1])).first()[0] or 1.0
    pace, shrink = np.array(steps)[:, None, None], np.array(decay)[:, None, None]
    value, mean, square = machine.value, np.zeros(machine.value.shape), np.zeros(machine.value.shape)
    for n in range(1, passes + 1):
        slope = pass_sums(data, replace(machine, value=value), [learn] * len(value), curved=False)[0] / rows
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        value = value - pace * mean / (1 - 0.9**n) / (np.sqrt(square / (1 - 0.999**n)) + 1e-8) - shrink * value
    return replace(machine, value=value)


def fit(data: DataFrame, machine: Machine, passes: int = 14, learn: Sequence[tuple[str, str]] | None = None, check: tuple[str, str] | None = None) -> tuple[Machine, np.ndarray, np.ndarray]:
    """The machine after up to ``passes`` passes over ``data`` (see ``ready_rows``), its curvature,
    and the mean log loss of each model on the rows to check.

    Each model keeps the best parameters that a pass has seen. A step that made it worse is
    taken back and tried shorter, also beyond ``passes`` until one step has helped. Ids that a
    model has not seen keep their start."""
    blocks = np.full(machine.value.shape[2], 2.0 * len(machine.inputs) + 2)
    blocks[0] /= 2
    best, better = [None] * len(machine.value), np.zeros(len(machine.value), int)
    pace, value = np.ones(len(machine.value)), machine.value
    for n in range(3 * passes):
        if n >= passes and better.min() > 1:
            break
        slope, bend, loss, checked = pass_sums(data, replace(machine, value=value), learn, check)
        cost = loss + (machine.precision * (value - machine.start) ** 2).sum(axis=(1, 2)) / 2
        following = value.copy()
        for m in range(len(value)):
            if n >= passes and better[m] > 1:
                continue  # done, whatever the other models still need
            if best[m] is None or cost[m] < best[m][0]:
                pull = slope[m] + machine.precision[m] * (value[m] - machine.start[m])
                best[m] = (cost[m], value[m], pull / (blocks * bend[m] + machine.precision[m]), bend[m], checked[m])
                pace[m] = min(2.0, 1.3 * pace[m])
                better[m] += 1
            else:
                pace[m] /= 2.5
            following[m] = best[m][1] - pace[m] * best[m][2]
        value = following
    seen = np.stack([b[3][:, :1] > 0 for b in best])
    done = replace(machine, value=np.where(seen, np.stack([b[1] for b in best]), machine.start))
    return done, np.stack([b[3] for b in best]), np.array([b[4] for b in best])
