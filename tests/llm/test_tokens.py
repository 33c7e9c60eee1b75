"""Encoding, decoding and packing against the tokenizers library and plain checks."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import lexicon, packing
from vitrine.llm.wordpieces import WordIds

#: Made up for the test: white space, special tokens, scripts and marks that cut differently.
ODD_TEXTS = [
    None, "", " ", "  ", "a  b", "a   b", "a \n b", "a\n\n b \n\n", "  lead", "x<|endoftext|> y  <|endoftext|>", "trail  ",
    "tab\t\tx \t y", "it's we'll 'S 'tis", "é ñ Ünï日本語 ΑΣ Σ", "İstanbul ŒUVRE éa", "a" * 500, "12345,678.", "x.,y", "foo.,", "!! ?? <|EndOfText|>",
    "\x1c x \x1f y", "The cat, THE CAT. the cat",
]


def rules(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return ODD_TEXTS + [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]


def test_ids_and_texts_are_those_of_the_library(spark, texts):
    known = Tokenizer.from_str(rules("byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    encoded = lexicon.encode_documents(docs, rules("byte_bpe_50k.json"), lexicon_words=300)
    for row in lexicon.decode_documents(encoded, rules("byte_bpe_50k.json")).collect():
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, row["text"]
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)
    assert lexicon.encode_documents(docs.limit(0), rules("byte_bpe_50k.json")).count() == 0


def test_transducer_finds_its_words_and_no_others():
    words = {w.encode(): [n, n + 1][: 1 + n % 2] for n, w in enumerate(["ing", "sing", "singing", "ring", "ringing", "é", "a"])}
    found = lexicon.Lexicon.compiled(words).mapped()
    assert [list(i) for i in found.find(list(words))] == list(words.values())
    assert found.find([b"", b"s", b"singin", b"singings", b"zing"]) == [None] * 5
    assert found.ends.size < len({w[:i] for w in words for i in range(len(w) + 1)})  # suffixes are shared
    assert lexicon.Lexicon.compiled({}).mapped().find([b"a"]) == [None]


def test_word_table_agrees_with_the_library(texts):
    known, table = Tokenizer.from_str(rules("word_bpe_49k.json")), WordIds(rules("word_bpe_49k.json"))
    for text in texts:
        assert np.frombuffer(table.of_text(text), "<u4").tolist() == known.encode(text or "", add_special_tokens=False).ids, text


def check_plan(histogram, most):
    fills, got = defaultdict(list), Counter()
    for length, first, last, sequence, offset in packing.plan_packing(histogram, most):
        got[length] += last - first
        for i in range(last - first):
            fills[sequence + i].append((offset, length))
    assert got == Counter(histogram)
    for parts in fills.values():
        parts.sort()
        assert [o for o, _ in parts] == list(np.cumsum([0, *(n for _, n in parts)]))[:-1]
        assert sum(n for _, n in parts) <= most
    return len(fills)


def test_plans_are_gapless_and_tight():
    rng = np.random.default_rng(4)
    lengths = np.minimum(4096, np.maximum(1, rng.lognormal(6.3, 1, 20_000))).astype(int)
    assert check_plan(dict(Counter(lengths.tolist())), 4096) <= 1.01 * lengths.sum() / 4096 + 1
    for histogram, most in (({}, 10), ({10: 3}, 10), ({1: 25}, 10), ({7: 5, 3: 4, 2: 9}, 10), ({60: 3, 40: 3, 1: 1}, 100)):
        assert check_plan(histogram, most) >= -(-sum(k * n for k, n in histogram.items()) // most)


def test_least_squares_is_optimal():
    rng = np.random.default_rng(1)
    a, b = rng.random((12, 40)), rng.random(12)
    x = packing.least_squares_from_zero(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-6).all() and abs(slope[x > 0]).max() < 1e-6


def test_documents_are_packed_whole(spark, texts):
    known = Tokenizer.from_str(rules("word_bpe_49k.json"))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, texts[-1]])], "doc_id bigint, text string, offset string")
    rows = packing.pack_documents(docs, rules("word_bpe_49k.json"), end_id=1, most=512, keep_ids=True).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r["length"] == len(r["ids"]) // 4 and r["ids_crc32"] == zlib.crc32(r["ids"]) and r["start"] == 512 * r["piece"]
        pieces[r["doc_id"]][r["piece"]] = bytes(r["ids"])
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate([*texts, texts[-1]]):
        ids = np.frombuffer(b"".join(pieces[i][p] for p in range(len(pieces[i]))), "<u4").tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == list(np.cumsum([0, *(n for _, n in parts)]))[:-1] and sum(n for _, n in parts) <= 512
    assert packing.pack_documents(docs.limit(0), rules("word_bpe_49k.json")).count() == 0
