"""Document quality by attention over passages, learned from document labels.

A label says that a document is good or bad, not which passage makes it so. Every passage
of the whole text is encoded, gated attention weighs the passages, and the weighted
representation is scored; the weights of all three are learned together from document
labels alone.

A passage is described by how often each kind of character follows each other, which
tells prose from shouting, symbol noise, tables and menus in any language, by how much of it
repeats a few characters on, and by which letters follow each other, which tells words from
gibberish. Labels seldom cover gibberish, so copies of some good documents with their letters
drawn anew are learned as bad ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import add_columns

PASSAGE_BYTES = 600
#: At most so many labelled documents, and so many passages of each (spread over the whole
#: text), are learned from: they fit on one machine.
TRAINING_DOCUMENTS = 8000
TRAINING_PASSAGES = 40

_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!", "?", "#*", "$%&", "|", "<>", "()[]{}", "'\"")
_KIND_OF = np.full(256, len(_KINDS), np.int64)
for _number, _characters in enumerate(_KINDS):
    _KIND_OF[list(_characters.encode())] = _number
_PAIRS = (len(_KINDS) + 1) ** 2
#: Pairs of letters share so many features.
_LETTER_GROUPS = 128
_FEATURES = _PAIRS + 1 + _LETTER_GROUPS
_LETTER_OF = np.full(256, 26, np.int64)
for _letters in _KINDS[:2]:
    _LETTER_OF[list(_letters.encode())] = range(26)
#: Distances at which a passage is compared with itself: words that repeat at once match at one.
_LAGS = range(2, 14)


def encode_passages(text: str | None) -> np.ndarray:
    """A row of features for each passage of the text; one row of zeros for an empty one."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return np.concatenate([_encoded(data[i : i + 1000 * PASSAGE_BYTES]) for i in range(0, max(1, data.size), 1000 * PASSAGE_BYTES)])


def _encoded(data: np.ndarray) -> np.ndarray:
    n = max(1, round(data.size / PASSAGE_BYTES))
    features = np.zeros((n, _FEATURES), np.float32)
    if data.size > 1:
        kinds = _KIND_OF[data]
        pairs = kinds[:-1] * (len(_KINDS) + 1) + kinds[1:]
        passage = np.arange(pairs.size) * n // pairs.size
        counts = np.bincount(passage * _PAIRS + pairs, minlength=n * _PAIRS).reshape(n, _PAIRS)
        sizes = counts.sum(axis=1)
        features[:, :_PAIRS] = np.sqrt(counts / sizes[:, None])
        letters = _LETTER_OF[data]
        words = np.flatnonzero((letters[:-1] < 26) & (letters[1:] < 26))
        groups = (letters[words] * 26 + letters[words + 1]) * 37 % 677 % _LETTER_GROUPS
        followed = np.bincount(passage[words] * _LETTER_GROUPS + groups, minlength=n * _LETTER_GROUPS).reshape(n, _LETTER_GROUPS)
        features[:, _PAIRS + 1 :] = np.sqrt(followed / np.maximum(1, followed.sum(axis=1))[:, None])
        first = np.cumsum(sizes) - sizes
        for lag in _LAGS:
            same = np.zeros(pairs.size, np.int32)
            same[: max(0, data.size - lag)] = data[:-lag] == data[lag:]
            np.maximum(features[:, _PAIRS], np.add.reduceat(same, first) / sizes, out=features[:, _PAIRS])
    return features


def gibberish(text: str) -> str:
    """``text`` with each letter from A to Z replaced by a random one of its case."""
    data = np.frombuffer(text.encode(), np.uint8).copy()
    drawn = np.random.default_rng(data.size).integers(0, 26, data.size)
    for first in b"aA":
        letters = (data >= first) & (data < first + 26)
        data[letters] = first + drawn[letters]
    return data.tobytes().decode()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionScorer:
    """Encoder, attention gates and final weights; documents are runs of passage rows."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fitted(cls, passages: np.ndarray, sizes: np.ndarray, good: np.ndarray, width: int = 24, epochs: int = 30, seed: int = 7) -> AttentionScorer:
        """Learned by Adam on batches of documents; ``sizes`` are passages per document."""
        rng = np.random.default_rng(seed)
        shapes = {"encode": (passages.shape[1], width), "shift": (width,), "look": (width, width), "gate": (width, width), "weigh": (width,), "score": (width,), "bias": (1,)}
        w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "bias") else np.zeros(s) for k, s in shapes.items()}
        model, first = cls(w), np.cumsum(sizes) - sizes
        mean, square, step = {k: np.zeros(s) for k, s in shapes.items()}, {k: np.zeros(s) for k, s in shapes.items()}, 0
        for _ in range(epochs if len(sizes) else 0):
            for some in np.array_split(rng.permutation(len(sizes)), max(1, len(sizes) // 128)):
                rows = np.concatenate([np.arange(first[d], first[d] + sizes[d]) for d in some])
                step += 1
                for k, g in model._gradients(passages[rows], sizes[some], good[some]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    w[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return model

    def _forward(self, x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        w, first = self.weights, np.cumsum(sizes) - sizes
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        power = np.exp(np.clip((look * gate) @ w["weigh"], -30, 30))
        attention = power / np.repeat(np.add.reduceat(power, first), sizes)
        whole = np.add.reduceat(attention[:, None] * h, first)
        return h, look, gate, attention, whole, _sigmoid(whole @ w["score"] + w["bias"])

    def scores(self, passages: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability that each document is good."""
        return self._forward(passages, sizes)[-1]

    def _gradients(self, x: np.ndarray, sizes: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(sizes) - sizes
        h, look, gate, attention, whole, score = self._forward(x, sizes)
        error = (score - good) / len(good)
        to_whole = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        pull = (h * to_whole).sum(axis=1)
        power = attention * (pull - np.repeat(np.add.reduceat(attention * pull, first), sizes))
        to_look, to_gate = power[:, None] * w["weigh"] * gate * (1 - look**2), power[:, None] * w["weigh"] * look * gate * (1 - gate)
        to_h = (attention[:, None] * to_whole + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ to_h + 1e-5 * w["encode"], "shift": to_h.sum(axis=0), "look": h.T @ to_look, "gate": h.T @ to_gate,
            "weigh": (look * gate).T @ power, "score": whole.T @ error, "bias": error.sum(keepdims=True),
        }


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most: int = TRAINING_DOCUMENTS) -> AttentionScorer:
    """A scorer learned from ``labels`` (``key``, ``quality`` 0 or 1): at most ``most`` rows,
    chosen by a hash of the key, with one text for each key. Null labels are left out; without
    any label every document scores one half."""
    chosen = labels.where("quality in (0, 1)").select(key, "quality").orderBy(F.xxhash64(F.lit("quality sample"), key), key).limit(most)

    def some_passages(text: str | None) -> bytes:
        every = encode_passages(text)
        return every[:: -(-len(every) // TRAINING_PASSAGES)].astype(np.float16).tobytes()

    def task():
        def work(texts, labels):
            # One in four good documents is also learned as gibberish.
            spoiled = [some_passages(gibberish(t)) if t and good and len(t) % 4 == 0 else None for t, good in zip(texts, labels, strict=True)]
            return list(map(some_passages, texts)), spoiled

        return work

    known = docs.select(key, text).join(F.broadcast(chosen), key).groupBy(key, "quality").agg(F.min(text).alias(text))
    rows = add_columns(known, [text, "quality"], "passages binary, spoiled binary", task).select("passages", "spoiled", "quality", key).collect()
    rows.sort(key=lambda r: (r[key], r["quality"]))
    learned = [(r["passages"], r["quality"]) for r in rows] + [(r["spoiled"], 0) for r in rows if r["spoiled"]]
    encoded = [np.frombuffer(p, np.float16).reshape(-1, _FEATURES) for p, _ in learned]
    passages = np.concatenate(encoded or [np.zeros((0, _FEATURES), np.float16)]).astype(np.float32)
    return AttentionScorer.fitted(passages, np.array([len(e) for e in encoded], int), np.array([good for _, good in learned], float))


def score_quality(docs: DataFrame, scorer: AttentionScorer, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (double, 0 to 1: how likely good) of each whole text. Null and
    empty texts are scored as one empty passage."""
    shipped = docs.sparkSession.sparkContext.broadcast(scorer)

    def task():
        def work(texts):
            scores = []
            for start in range(0, len(texts), 50):
                encoded = [encode_passages(t) for t in texts[start : start + 50]]
                scores += shipped.value.scores(np.concatenate(encoded), np.array([len(e) for e in encoded])).tolist()
            return (scores,)

        return work

    return add_columns(docs, [text], "score double", task)
