"""Near duplicates, repeated passages and repeated line blocks against brute force."""

import random

import numpy as np
import pytest
import xxhash

from vitrine.llm import line_chunks, sentence_spans, simhash
from vitrine.llm.components import component_roots

SCHEMA = "doc_id bigint, text string, fingerprint string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def invented_texts(rng, n):
    """Made up for the test: random words, copies with a word changed, and odd rows."""
    words = [f"{a}{b}" for a in ("lo", "mi", "Ra", "té") for b in ("n", "sk", "va", "po", "ül")]
    texts = []
    for i in range(n):
        if i % 3 and texts:
            copy = rng.choice(texts).split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choice(words) for _ in range(rng.randrange(1, 400))))
    return [*texts, None, "", " \n\t", "one", "ONE", "two words", texts[0]]


def test_groups_match_brute_force(spark):
    texts = invented_texts(random.Random(3), 120)
    rows = [(i, t, "clashing column") for i, t in enumerate(texts)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    groups = plain_components(prints)
    assert {r["doc_id"]: r["component_id"] for r in got} == groups
    assert len(set(groups.values())) < len(groups) - 6


def test_links_are_complete_for_any_bits(spark):
    rng = np.random.default_rng(5)
    start = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = set(start.tolist())
    for v in start.tolist():
        for flips in range(1, 5):
            values.add(v ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    frame = spark.createDataFrame(signed, "fingerprint bigint")
    for bits in (1, 3):
        got = {(r["a"], r["b"]) for r in simhash.fingerprint_links(frame, bits).collect()}
        wanted = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
        assert got == wanted
    with pytest.raises(ValueError, match="bits"):
        simhash.fingerprint_links(frame, 4)


def test_groups_of_null_keys_and_no_rows(spark):
    rows = [(None, "a b c", ""), (4, "a b c", ""), (4, "a b c", ""), (None, "d e f g", "")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in got if r["component_id"]) == [("4", 4), ("4", 4), ("None", 4)]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_cycle(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {101: 100, 102: 100}


PASSAGE = " ".join(f"Sentence {n} of it tells again what was told of the old mill." for n in ("one", "two", "three", "four", "five"))


def test_later_copies_of_a_passage_go(spark):
    rows = [
        (1, f"A first text. {PASSAGE} It ends here.", "x"),
        (2, f"Another start without a stop {PASSAGE} Its own end.", "x"),
        (3, "Nothing here is repeated. Not at all, in any of the sentences, however long this text of many words may be.", "x"),
        (4, None, "x"),
        (5, "", "x"),
        (6, f"A first text. {PASSAGE} It ends here.", "x"),
        (6, f"A first text. {PASSAGE} It ends here.", "x"),
        (7, f"{PASSAGE}\n{PASSAGE}", "x"),
    ]
    got = sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {r["doc_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "text", "fingerprint", "removed_chars"}
    assert [texts[i] for i in (1, 3, 4, 5)] == [rows[i - 1][1] for i in (1, 3, 4, 5)]
    assert texts[2].startswith("Another start without a stop Sentence one") and "two" not in texts[2] and texts[2].endswith("Its own end.")
    assert texts[6].strip() in ("", "It ends here.") and texts[7].strip() == ""
    assert all(r["removed_chars"] == len(dict((a, b) for a, b, _ in rows)[r["doc_id"]] or "") - len(r["text"] or "") for r in got)


def test_spans_slide_over_all_sentences():
    text = PASSAGE + " Short. End."
    spans = sentence_spans.sentence_spans(text, 20)
    assert spans[0][0] == 0 and all(len(text[a:b].split()) >= 20 for a, b, _ in spans)
    moved = sentence_spans.sentence_spans("Lead in. " + text, 20)
    assert {h for *_, h in spans} <= {h for *_, h in moved}


def test_a_passage_goes_to_its_last_short_sentence(spark):
    passage = " ".join(" ".join(f"w{n}x{i}" for i in range(n)) + "." for n in (15, 10, 5))
    after = " ".join(f"own{i}" for i in range(30)) + "."
    rows = [(1, f"One start. {passage} An end.", "x"), (2, f"Another start. {passage} {after}", "x")]
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: f"Another start. {after}"}


def test_shared_line_blocks_go_after_their_first_place(spark):
    rng = random.Random(2)

    def line():
        return " ".join(rng.choice("abcdefgh") * 3 for _ in range(6))

    block = [line() for _ in range(12)]
    rows = [(i, "\n".join([line() for _ in range(i)] + block + [line()]), "x") for i in range(1, 7)]
    rows += [(8, None, "x"), (9, "", "x"), (10, block[3], "x"), (11, rows[0][1], "x"), (11, rows[0][1], "x")]
    got = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = dict((a, b) for a, b, _ in rows)
    assert all(got[i]["text"] == whole[i] for i in (1, 8, 9, 10))
    for i in range(2, 7):
        assert got[i]["text"].split("\n") == [x for x in whole[i].split("\n") if x not in block]
    assert got[11]["text"] == ""


def test_repeated_blocks_go_whole_at_any_length(spark):
    rows = []
    for n in range(2, 14):
        block = "\n".join(f"line {k} of block {n}" for k in range(n))
        rows += [(n, f"before {n}\n{block}\nafter {n}", "x"), (100 + n, f"start {n}\n{block}\nend {n}", "x")]
    rows += [(200, "la\nla\nla", "x"), (201, "Title\n\nfirst", "x"), (202, "Title\n\nsecond", "x")]
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"start {i - 100}\nend {i - 100}" if 100 < i < 200 else text for i, text, _ in rows}


def test_chunks_that_differ_stay_though_their_hashes_agree(spark):
    rows = [(1, 0, 0, 3, 5, "a\nb"), (2, 0, 0, 3, 5, "a\nc"), (3, 0, 0, 3, 5, "a\nb"), (4, 0, 0, 3, 6, "a\nb")]
    copies = spark.createDataFrame(rows, "doc_id int, _text_key int, start int, end int, hash int, bytes string")
    assert [r["doc_id"] for r in line_chunks.later_copies(copies, "doc_id").collect()] == [3]


def test_chunk_boundaries_follow_the_content():
    lines = [f"line {i} of a long text" for i in range(60)]
    own = {h for a, b, h in line_chunks.line_chunks("\n".join(lines))}
    moved = {h for a, b, h in line_chunks.line_chunks("\n".join(["two more", "lines before", *lines]))}
    long = [b - a for a, b, _ in line_chunks.line_chunks("\n".join(lines)) if b - a > 60]
    assert len(long) > 5 and len(own - moved) <= 1


def plain_later_blocks(rows):
    """The lines left when every pair of neighbouring lines that stands earlier goes."""
    first, left = {}, {}
    for key, text in sorted(rows):
        lines = text.split("\n")
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:], strict=False)):
            where = first.setdefault(pair, (key, i))
            if where[0] != key or i >= where[1] + 2:
                gone |= {i, i + 1}
        left[key] = [x for i, x in enumerate(lines) if i not in gone]
    return left


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(21)
    blocks = [[f"b{b} line {i}" for i in range(rng.randrange(1, 12))] for b in range(12)]
    rows = []
    for key in range(80):
        lines = []
        for n in range(rng.randrange(1, 6)):
            lines += rng.choice(blocks) if rng.random() < 0.5 else [f"own {key} {n}"]
        rows.append((key, "\n".join(lines)))
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    wanted = plain_later_blocks(rows)
    assert {r["doc_id"]: [x for x in r["text"].split("\n") if x] for r in got} == wanted


def test_the_first_copy_of_a_repeated_sentence_stays_whole(spark):
    sentence = "This one sentence of twelve words is said again and again here. "
    rows = [(1, sentence * 5, 1), (2, "Quite other words stand here. " + sentence * 2, 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, removed_chars int")
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_passages(table).collect()}
    assert got[1].startswith(sentence * 2) and got[2] == "Quite other words stand here. "
    assert sentence_spans.remove_repeated_passages(table.limit(0)).count() == 0


def test_spans_have_several_parts_even_of_one_long_sentence():
    long = " ".join(f"w{i}{',' if i % 9 == 8 else ''}" for i in range(60))
    for text in (long, long.replace(",", "")):
        spans = sentence_spans.sentence_spans(text, 20)
        assert len(spans) >= 2 and max(len(text[a:b].split()) for a, b, _ in spans) <= 40
    assert sentence_spans.sentence_spans(" ".join(["word"] * 19), 20) == []


def plain_repeats(rows, words):
    """Places in later texts whose whole run of ``words`` words stands in an earlier text."""
    seen, again = set(), {}
    for key, text in sorted(rows):
        found = text.split()
        runs = [tuple(found[i : i + words]) for i in range(len(found) - words + 1)]
        again[key] = {j for i, r in enumerate(runs) if r in seen for j in range(i, i + words)}
        seen |= set(runs)
    return again


def test_removed_sentences_match_repeated_word_runs(spark):
    rng = random.Random(31)
    passages = [" ".join(" ".join(f"p{p}s{s}w{w}" for w in range(rng.randrange(4, 15))) + "." for s in range(8)) for p in range(6)]
    rows = []
    for key in range(50):
        own = [" ".join(f"k{key}n{n}w{w}" for w in range(7)) + "." for n in range(4)]
        rows.append((key, " ".join([own[0], rng.choice(passages), own[1], rng.choice(passages), own[2]])))
    got = sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    again = plain_repeats(rows, 20)
    for r in got:
        words = dict(rows)[r["doc_id"]].split()
        left = [w for i, w in enumerate(words) if i not in again[r["doc_id"]]]
        assert set(left) <= set(r["text"].split()) and set(r["text"].split()) - set(left) <= {w for w in words if words.count(w) > 1}
