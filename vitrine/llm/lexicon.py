"""Byte-level BPE encoding with a word lexicon in a minimal acyclic transducer.

The corpus's most frequent words, with the white space before them, are compiled into
an automaton whose words share prefixes and suffixes. Following a word adds up the
numbers on its transitions to the word's position in sorted order, under which its
token ids are stored. The arrays are shipped once, written to a file of the task and
memory-mapped, and a batch's new words are followed through them together. Words
outside the lexicon are merged exactly, by the vocabulary's own rules.

A text is cut before spaces. That never splits a piece of the vocabulary's own
pre-tokenization, except within longer runs of white space, where its own cutting is
used.
"""

from __future__ import annotations

import functools
import json
import re
import tempfile
from array import array

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import add_columns, stored

#: Words in the lexicon and their longest length in characters: they bound what is shipped.
LEXICON_WORDS, LONGEST_WORD = 50_000, 40
#: Words that a worker remembers besides; when full, the table starts anew.
MOST_WORDS = 700_000

#: How byte-level vocabularies cut texts into pieces before merging.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters by which such vocabularies write the bytes that don't print.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
_BYTES = {chr(256 + _UNPRINTED.index(b)) if b in _UNPRINTED else chr(b): b for b in range(256)}
#: White space in which a cut before every space would be wrong.
_LONG_SPACE = re.compile(r"\s (?:\s|\Z)")


class Merges:
    """The merge rules of a byte-level BPE vocabulary."""

    def __init__(self, tokenizer_json: str):
        told = json.loads(tokenizer_json)
        vocabulary = told["model"]["vocab"]
        merged = [vocabulary[r.replace(" ", "") if isinstance(r, str) else "".join(r)] for r in told["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary must number its tokens in the order of its merges")
        self.token_bytes = {i: bytes(_BYTES[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        ranks = {token: i for i, token in self.token_bytes.items() if i not in self.special.values()}
        #: The ids of any text without special tokens: its pieces' bytes, merged pair by pair.
        self.text = tiktoken.Encoding("merges", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}


class Lexicon:
    """A minimal acyclic transducer from words to lists of ids, in six integer arrays."""

    def __init__(self, arrays: list[np.ndarray]):
        self.keys, self.targets, self.skips, self.ends, self.firsts, self.ids = arrays

    @classmethod
    def compiled(cls, words: dict[bytes, list[int]]) -> Lexicon:
        """State 256 * s + byte leads to a target and skips the words before it. The words
        come sorted, so what lies below a state is complete when the next word leaves it;
        then the state is merged with an equal one."""
        known: dict[tuple, int] = {}
        below: list[int] = []  # words below each state
        keys, targets, skips, ends = [], [], [], []

        def settled(state: list) -> int:
            form = (state[0], tuple(state[1]))
            if form not in known:
                known[form] = number = len(below)
                total = int(state[0])
                for byte, target in state[1]:
                    keys.append(256 * number + byte)
                    targets.append(target)
                    skips.append(total)
                    total += below[target]
                below.append(total)
                ends.append(int(state[0]))
            return known[form]

        order = sorted(words)
        path, last = [[False, []]], b""
        for word in [*order, b""]:
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            while len(path) > shared + 1:
                target = settled(path.pop())
                path[-1][1].append((last[len(path) - 1], target))
            path += [[False, []] for _ in word[shared:]]
            if word:
                path[-1][0] = True
            last = word
        settled(path[0])
        firsts = np.cumsum([0, *(len(words[w]) for w in order)])
        ids = [i for w in order for i in words[w]]
        return cls([np.array(a, np.int64) for a in (keys, targets, skips, ends, firsts, ids)])

    def mapped(self) -> Lexicon:
        """The same arrays, memory-mapped from a file of this process that has no name."""
        arrays = (self.keys, self.targets, self.skips, self.ends, self.firsts, self.ids)
        with tempfile.TemporaryFile() as file:
            for a in arrays:
                file.write(a.tobytes())
            file.flush()
            whole = np.memmap(file, np.int64, "r") if sum(a.size for a in arrays) else np.empty(0, np.int64)
        return Lexicon(np.split(whole, np.cumsum([a.size for a in arrays])[:-1]))

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None for words that the lexicon lacks."""
        if not words or not self.keys.size:
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), self.ends.size - 1)
        place = np.zeros(len(words), np.int64)
        going = np.arange(len(words))
        depth = 0
        while (going := going[lengths[going] > depth]).size:
            key = 256 * state[going] + text[starts[going] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), self.keys.size - 1)
            known = self.keys[at] == key
            state[going[~known]] = -1
            going, at = going[known], at[known]
            place[going] += self.skips[at]
            state[going] = self.targets[at]
            depth += 1
        found = (state >= 0) & (self.ends[state] == 1)
        return [self.ids[self.firsts[p] : self.firsts[p + 1]] if f else None for p, f in zip(place.tolist(), found.tolist(), strict=True)]


class Encoder:
    """Ids of texts; remembers the words of earlier batches."""

    def __init__(self, merges: Merges, lexicon: Lexicon):
        self.merges, self.lexicon = merges, lexicon
        self.known: dict[str, bytes] = {}
        self.special = re.compile("|".join(map(re.escape, merges.special)) or r"(?!)")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null and empty texts."""
        cut = [None if t is None or _LONG_SPACE.search(t) or self.special.search(t) else t.split(" ") for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        self._learn(list({w for words in cut if words for w in words[1:]} - self.known.keys()))
        ids = []
        for text, words in zip(texts, cut, strict=True):
            if not text:
                ids.append(np.empty(0, np.int32))
            elif words is None:
                ids.append(np.array(self._in_parts(text), np.int32))
            else:
                first = array("i", self.merges.text(words[0])).tobytes()
                ids.append(np.frombuffer(first + b"".join(map(self.known.__getitem__, words[1:])), np.int32))
        return ids

    def _learn(self, words: list[str]) -> None:
        for word, ids in zip(words, self.lexicon.find([b" " + w.encode() for w in words]), strict=True):
            self.known[word] = array("i", self.merges.text(" " + word)).tobytes() if ids is None else ids.astype(np.int32).tobytes()

    def _in_parts(self, text: str) -> list[int]:
        """Texts with special tokens or longer white space, by the vocabulary's own cutting."""
        ids, at = [], 0
        for found in self.special.finditer(text):
            ids += [*self.merges.text(text[at : found.start()]), self.merges.special[found[0]]]
            at = found.end()
        return ids + self.merges.text(text[at:])


@functools.lru_cache(maxsize=1)
def _merges(tokenizer_json: str) -> Merges:
    return Merges(tokenizer_json)


def frequent_words(docs: DataFrame, text: str = "text", most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words after a space, counted over all of ``docs``: as many steps of
    frequency as hold ``most`` words together, so that no more than these are collected."""
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    often = words.groupBy("word").count().where("count > 1").withColumn("step", F.floor(16 * F.log2("count")).cast("int"))
    often = stored(often, "frequent-words")
    total, least = 0, None
    for row in sorted(often.groupBy("step").agg(F.count("*").alias("n")).collect(), reverse=True):
        total += row["n"]
        if total > most:
            break
        least = row["step"]
    return [] if least is None else [r["word"] for r in often.where(F.col("step") >= least).select("word").collect()]


def encode_documents(docs: DataFrame, tokenizer_json: str, text: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with ``ids`` (array<int>): the token ids of each whole text, as the
    vocabulary's own library gives them, special tokens in the text included. Null and
    empty texts have none."""
    context = docs.sparkSession.sparkContext
    merges = _merges(tokenizer_json)
    lexicon = Lexicon.compiled({f" {w}".encode(): merges.text(f" {w}") for w in frequent_words(docs, text, lexicon_words) if not any(t in w for t in merges.special)})
    shipped = context.broadcast((tokenizer_json, lexicon))

    def task():
        rules, words = shipped.value
        encoder = Encoder(_merges(rules), words.mapped())
        return lambda texts: (encoder.encode(texts),)

    return add_columns(docs, [text], "ids array<int>", task)


def decode_documents(rows: DataFrame, tokenizer_json: str, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded`` (string): the text that their ``ids`` stand for."""
    shipped = rows.sparkSession.sparkContext.broadcast(tokenizer_json)

    def task():
        token = _merges(shipped.value).token_bytes.__getitem__
        return lambda lists: ([b"".join(map(token, one or ())).decode("utf-8", "replace") for one in lists],)

    return add_columns(rows, [ids], "decoded string", task)
