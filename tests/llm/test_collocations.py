"""Phrase counts and collocations against plain counting."""

import random
import re
from collections import Counter

import numpy as np

from vitrine.llm import collocations


def plain_collocations(rows, least, first, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for n in range(1, min(longest, len(words) - i) + 1):
                    counts[lang, tuple(words[i : i + n])] += 1
    often = {p: n for p, n in counts.items() if n >= least and len(p[1]) > 1}
    inside = {
        (lang, p[i:j]) for (lang, p), n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) and n >= often[lang, p[i:j]]
    }
    found = {}
    for (lang, p), a in often.items():
        if (lang, p) not in inside:
            cuts = []
            for k in range(1, len(p)):
                left, right = counts[lang, p[:k]], counts[lang, p[k:]]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, ranked in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:first], 1)
    }


def invented_rows(seed, n):
    rng = random.Random(seed)
    words = ["New", "york", "of", "the", "état", "a\x85b", "x", "ſ", "İ", "in", "spite", "\x00"]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 30)):
            parts += rng.choice([[rng.choice(words)], ["in", "spite", "of"], ["new", "york", "city", "hall"]])
            parts.append(rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]))
        rows.append((rng.choice(["en", "de", None]), " ".join(parts) if i % 17 else None))
    return rows + rows[:5]


def test_collocations_match_plain_counting(spark, monkeypatch):
    rows = invented_rows(4, 400)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int").repartition(5)
    for least, first in ((5, 2000), (40, 7), (400, 5)):
        got = {tuple(r) for r in collocations.collocations(docs, least=least, first=first).collect()}
        assert got == plain_collocations(rows, least, first)
    assert collocations.collocations(docs, least=100_000).count() == 0
    for few in (docs.limit(0), docs.where("text is null"), docs.limit(1)):
        assert collocations.collocations(few).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    counts = "cast({} as decimal(19, 0))"
    a, n, left, right = 9 * 10**14, 9 * 10**17, 9 * 10**14 + 7, 9 * 10**15 + 1
    sql = f"({counts.format(f'1000 * {a}L')} * {counts.format(f'{n}L')}) div ({counts.format(f'{left}L')} * {counts.format(f'{right}L')})"
    assert spark.sql(f"select {sql} as s").first()["s"] == 1000 * a * n // (left * right)


def test_automata_add_up_whatever_the_pieces():
    rng = np.random.default_rng(1)
    words = [b"a", b"b", b"c", "é".encode()]
    wanted, pieces = Counter(), []
    for _ in range(6):
        lengths = rng.integers(1, 5, 50)
        paths = np.where(np.arange(4) < lengths[:, None], rng.integers(1, 5, (50, 4)), 0)
        pieces.append(collocations.Automaton(words, paths, np.ones(50, np.int64)).packed())
        wanted.update(tuple(words[i - 1] for i in p if i) for p in paths.tolist())
    halves = [collocations.Automaton.union(pieces[i : i + 3], 4).packed() for i in (0, 3)]
    for whole in (collocations.Automaton.union(pieces, 4), collocations.Automaton.union(halves, 4)):
        got = {tuple(whole.words[i - 1] for i in p if i): n for p, n in zip(whole.paths.tolist(), whole.weights.tolist(), strict=True)}
        assert got == wanted
    prefix = Counter()
    for path, n in wanted.items():
        for k in range(1, len(path) + 1):
            prefix[path[:k]] += n
    found = {tuple(whole.words[i - 1] for i in p): n for _, ps, ns in whole.frequent(3, 1) for p, n in zip(ps.tolist(), ns.tolist(), strict=True)}
    assert found == {p: n for p, n in prefix.items() if n >= 3}


def test_a_long_text_is_cut_at_line_ends_only(monkeypatch):
    monkeypatch.setattr(collocations, "TEXT_AT_ONCE", 10)
    assert list(collocations._stretches(b"one two\nthree four\nfive\n" + b"x" * 30)) == [b"one two\nthree four", b"five\n" + b"x" * 30]
