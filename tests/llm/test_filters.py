"""Private data, quality, fingerprints, URL rules and line rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import jobs, line_frequency, private_data, quality, spot_signatures, url_rules

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, name in enumerate(private_data.KINDS):
        for m in re.finditer(PATTERNS[name], text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": name != "ip" or all(int(p) < 256 for p in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[name]:
                found.append((kind, *m.span()))
    return found


def test_strict_spans_are_those_of_the_plain_patterns():
    rng = random.Random(6)
    for _ in range(30_000):  # invented noise of the characters that matter
        text = "".join(rng.choice("01245@.. -+()a%b") for _ in range(rng.randint(0, 40)))
        assert private_data.strict_spans(text) == plain_spans(text), text
    assert private_data.strict_spans("a" * 300_000 + "@ " + "7" * 300_000) == []


def test_private_data_is_found_and_masked(spark):
    # Invented addresses and numbers; the card numbers only pass the checksum.
    texts = {
        1: "Write to jo.doe@mail.example.com or call +1 (212) 555-0188 today",
        2: None,
        3: "",
        4: "from 10.1.2.3 with card 4539 1488 0343 6467 and 999.1.1.1",
        5: "nothing here in 2024",
        6: "two cards 4539148803436467 4539148803436467 side by side",
    } | {i: f"card {4539148803436467}" for i in range(7, 30)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, private int")
    found = private_data.find_private_data(docs)
    got = {r["doc_id"]: r for r in found.withColumn("masked", private_data.masked(F.col("text"), F.col("private"))).collect()}
    for i, text in texts.items():
        assert [tuple(s)[:3] for s in got[i]["private"] if s["strict"]] == plain_spans(text or "")
    assert got[1]["masked"] == "Write to <email> or call <phone> today"
    assert got[4]["masked"] == "from <ip> with card <card> and 999.1.1.1"
    assert [got[i]["masked"] for i in (2, 3, 5)] == [None, "", texts[5]]
    assert got[6]["masked"] == "two cards <card> <card> side by side"  # no strict match, as both run together
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_private_data_is_counted_by_kind(spark, tmp_path):
    # Invented addresses and numbers.
    texts = ["a@b.example c@d.example e@f.example 10.1.2.3 and 10.1.2.4", "4539 1488 0343 6467", "+1 (212) 555-0188", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.private_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(3, 2, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0)]


def test_estimated_truth_follows_reliable_votes():
    counts = {(2, True, "yyy-pfl"): 500, (2, False, "yyy-pfl"): 20, (2, False, "nnn-pfl"): 300, (2, False, "ynn-pfl"): 40}
    truth = private_data.estimate_truth(counts)
    assert truth[2, False, "yyy-pfl"] > 0.95 and truth[2, False, "nnn-pfl"] < 0.05
    assert private_data.accepted_patterns(counts) == ["2:yyy-pfl"] and private_data.accepted_patterns({}) == []


def test_attention_gradients_are_right():
    rng = np.random.default_rng(0)
    x, sizes, good = rng.random((9, 5)), np.array([2, 3, 4]), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionScorer.fitted(x, sizes, good, width=4, epochs=1)

    def loss():
        p = model.scores(x, sizes)
        return -(good * np.log(p) + (1 - good) * np.log(1 - p)).mean()

    for name, slope in model._gradients(x, sizes, good).items():
        w = model.weights[name]
        at = tuple(0 for _ in w.shape)
        w[at] += 1e-5
        above = loss()
        w[at] -= 2e-5
        numeric = (above - loss()) / 2e-5
        w[at] += 1e-5
        assert abs(numeric - slope[at]) < 1e-4, name


def test_quality_is_learned_from_other_documents(spark, mid_dir):
    scored = jobs.quality_scores(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    good, bad = [r["score"] for r in rows if r["quality"] == 1], [r["score"] for r in rows if r["quality"] == 0]
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad)
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in rows) > 0.93 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 700_000)], "doc_id bigint, text string")
    unlabelled = quality.fit_quality(odd, labels.limit(0))
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, unlabelled).collect())


def test_gibberish_scores_as_bad(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    scorer = quality.fit_quality(docs, labels.where(~jobs.held_out()))
    good = docs.join(labels.where("quality = 1"), "doc_id").where(jobs.held_out()).where("length(text) > 200").select("doc_id", "text")
    rows = [(r["doc_id"], quality.gibberish(r["text"][::-1])) for r in good.collect()]
    scores = [r["score"] for r in quality.score_quality(spark.createDataFrame(rows, "doc_id bigint, text string"), scorer).collect()]
    assert len(scores) > 50 and sum(s < 0.5 for s in scores) > 0.95 * len(scores)


def plain_likeness(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_and_near_duplicates(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10_001, None), (10_002, ""), (10_003, "the of"), (10_004, "Mill"), (10_005, "the old mill")], docs.schema)
    prints = docs.union(odd).select("doc_id", "text", spot_signatures.signatures(F.col("text")).alias("s"))
    rows = {r["doc_id"]: r for r in prints.collect()}
    assert rows[10_001]["s"] == rows[10_002]["s"] == [] and all(len(rows[i]["s"]) == 1 for i in (10_003, 10_004))
    sets = {i: set(r["s"]) for i, r in rows.items()}
    compared = prints.select(F.col("doc_id").alias("a"), F.col("s").alias("s_a")).where("a < 60")
    compared = compared.crossJoin(prints.select(F.col("doc_id").alias("b"), F.col("s").alias("s_b")))
    for r in compared.select("a", "b", spot_signatures.likeness(F.col("s_a"), F.col("s_b")).alias("likeness")).collect():
        assert abs(r["likeness"] - plain_likeness(sets[r["a"]], sets[r["b"]])) < 1e-9
    for least in (0.4, 0.8):
        got = {r["doc_id"]: r["near_group"] for r in spot_signatures.near_duplicate_groups(prints, "doc_id", "s", least).collect()}
        assert got == plain_groups(sets, least) and len(set(got.values())) < len(got)


def plain_groups(sets, least):
    """The smallest id that each id reaches, all pairs compared."""
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and plain_likeness(sets[a], sets[b]) >= least:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_large_and_chained_groups_of_near_duplicates(spark):
    """Random sets around a few centres and chains of sets that drift apart, many near the limit."""
    draw = random.Random(5)
    sets = {}
    for centre in range(4):
        base = draw.sample(range(3000), 60)
        for _ in range(120):
            sets[len(sets)] = set(base) ^ set(draw.sample(range(3000), draw.randrange(12)))
        for _ in range(40):
            base = base[3:] + draw.sample(range(3000), 3)
            sets[len(sets)] = set(base)
    for _ in range(100):
        sets[len(sets)] = set(draw.sample(range(40), draw.randrange(1, 12)))
    sets[len(sets)] = sets[0]
    keys = draw.sample(range(10_000), len(sets))
    sets = {k: sets[i] for i, k in enumerate(keys)}
    prints = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()] + [(None, [9_999])], "id bigint, s array<int>")
    got = {r["id"]: r["near_group"] for r in spot_signatures.near_duplicate_groups(prints, "id", "s").collect()}
    assert got.pop(None) is None and got == plain_groups(sets, 0.8)
    assert spot_signatures.near_duplicate_groups(prints.limit(0), "id", "s").count() == 0


def test_a_small_edit_keeps_the_likeness_at_any_number_of_spots(spark):
    rows = []
    for spots in range(30):
        words = [f"{'the ' if i < spots else ''}word{spots}x{i}" for i in range(70)]
        rows.append((spots, " ".join(words), " ".join([*words[:-2], "the new", "the end"])))
    own, changed = (spot_signatures.signatures(F.col(c)) for c in ("text", "edited"))
    pairs = spark.createDataFrame(rows, "spots int, text string, edited string")
    got = {r["spots"]: r["likeness"] for r in pairs.select("spots", spot_signatures.likeness(own, changed).alias("likeness")).collect()}
    assert len(got) == 30 and min(got.values()) > 0.6


def test_longest_site_rule_decides(spark):
    urls = {
        "https://www.Example.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17#a": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://a.com/de/casino": ("a.com", "/de/casino", "com/de/", "block"),
        "x://a.com/DE/casino-x": ("a.com", "/DE/casino-x", None, "block"),
        "x://a.net/casinos": ("a.net", "/casinos", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "a://b://c/d?e://f": ("b:", "//c/d", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = url_rules.rule_table(spark, [url_rules.site_rule(*r) for r in jobs.SITE_RULES] + [url_rules.word_rule("casino")])
    pages = spark.createDataFrame([(u, "clash") for u in [*urls, None, "no scheme"]], "url string, host string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 2
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]], r["url"]
    with pytest.raises(ValueError, match="token"):
        url_rules.rule_table(spark, [url_rules.site_rule("/", "block")])


def test_word_rules_match_brute_force(spark):
    rng = random.Random(17)
    parts = [*{t for w in url_rules.BLOCKED_WORDS for t in w.split()}, "Free", "MOVIES", "x1", "é", "news", "10"]
    urls = ["http://a.test/" + "".join(rng.choice(parts) + rng.choice(["-", "/", "_", "", "+"]) for _ in range(rng.randrange(7))) for _ in range(600)]
    rules = url_rules.rule_table(spark, [url_rules.word_rule(w) for w in url_rules.BLOCKED_WORDS])
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: r["verdict"] for r in url_rules.judge_urls(pages, rules).collect()}
    for url in urls:
        words = f" {' '.join(re.findall('[^\\W_]+', url.lower()))} "
        assert (got[url] == "block") == any(f" {w} " in words for w in url_rules.BLOCKED_WORDS), url
    assert {"allow", "block"} == set(got.values()) and url_rules.judge_urls(pages.limit(0), rules).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_counts_match_brute_force(spark, small_dir):
    rng = random.Random(1)
    odd = [None, "", " \n ", "a a a a", "a b c a b c", "a b", "é\u00a0b\x85 |<", "x\n\nx\n x\nx"]
    odd += [" ".join(rng.choice("abc") for _ in range(n)) for n in range(3, 60)]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    rows = docs.union(spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)], docs.schema))
    for r in line_frequency.text_counts(rows).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == plain_counts(r["text"]), r["text"]


def test_documents_of_shared_lines_are_rejected(spark):
    def own(i, n):
        return " ".join(f"w{i}x{j}" for j in range(n))

    menu = own("menu", 40)
    rows = [(i, f"{menu}\n{own(i, 20)}", "a") for i in range(12)] + [(20 + i, f"{own(20 + i, 80)}\n{menu.upper()}", "a") for i in range(20)]
    rows += [(50 + i, f"{own('copy', 70)}\n{own('copy', 9)}", "b") for i in range(15)] + [(70, f"{menu}\n{own(70, 19)}", None), (71, None, None), (72, own(72, 20), "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, kept int")
    judged = line_frequency.judge_quality(docs)
    assert judged.columns[-3:] == ["base_failed", "kept", "shared"]
    got = {r["doc_id"]: r for r in judged.collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if not r["kept"]} == {*range(12), 71, 72}
    assert {i for i, r in got.items() if r["base_failed"]} == {71, 72}
    assert all(got[50 + i]["shared"] == 0 for i in range(15))  # exact copies are one document
    assert {i: r["text"] for i, r in got.items()} == {i: own(i, 20 if i < 20 else 80) if i < 40 else text for i, text, _ in rows}
    assert line_frequency.judge_quality(docs.limit(0)).count() == 0


def plain_without_shared(rows, least):
    def lines(text):
        return [(x, re.sub(r"\s+", " ", x.lower()).strip(" ")) for x in (text or "").split("\n")]

    holders = {}
    for text, host in set(rows):
        for whole, line in lines(text):
            if re.search(r"[^ \t-\r]", whole):
                holders.setdefault((host or "", line), set()).add(text)
    return {
        (text, host): text and "\n".join(whole for whole, line in lines(text) if len(holders.get((host or "", line), ())) < least) for text, host in rows
    }


def test_shared_lines_match_brute_force(spark):
    rng = random.Random(12)
    lines = ["Home", "home ", "About  us", "about us", "", " ", "x", "y z", "long line of words", "é", "\t"]
    rows = [("\n".join(rng.choice(lines) for _ in range(rng.randrange(6))), rng.choice(["a", "b", None])) for _ in range(60)] + [(None, "a")] * 2
    docs = spark.createDataFrame(rows, "text string, source string")
    for least in (2, 9):
        wanted = plain_without_shared(rows, least)
        got = line_frequency.without_shared_lines(docs.withColumn("whole", F.col("text")), least_documents=least).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r["text"] == wanted[r["whole"], r["source"]], r


def test_a_line_stays_shared_as_its_host_grows(spark):
    menu = " ".join(f"menu{j}" for j in range(60))
    rows = [(i, f"{menu}\npage {i}", "a") for i in range(12)]
    rows += [(100 + i, " ".join(f"w{i}x{j}" for j in range(60)), "a") for i in range(200)]
    for some in (rows[:12], rows):
        judged = line_frequency.judge_quality(spark.createDataFrame(some, "doc_id bigint, text string, source string"))
        assert {r["doc_id"] for r in judged.where("not kept").collect()} == set(range(12))
