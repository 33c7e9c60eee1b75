"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

from vitrine.llm import conversations


def plain_report(rows):
    """The report by a shortest-path search that carries whole edit strings."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, kinds, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        visible = re.findall("[^ \t-\r]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        kinds.append(fault)
        if fault:
            counts[fault] += 1
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:]) in done and (at, roles[-1:], audit) not in done:
            continue
        done |= {(at, roles[-1:]), (at, roles[-1:], audit)}

        def go(more, letter, step, role=None, text="", cost=cost, audit=audit, at=at, roles=roles, out=out):
            new = roles + (role[:1] or "?") if role is not None else roles
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + more, audit + letter, at + step, new, out + ((f"{role}:{text}",) if role is not None else ())))

        for role in ("user", "assistant"):
            go(2, "I", 0, role)
        if at < len(rows):
            _, role, text = rows[at]
            go(3, "D", 1)
            if kinds[at] in (None, "truncated"):
                extra = int(kinds[at] == "truncated")
                go(extra, "K", 1, role, text)
                for other in ("user", "assistant"):
                    go(2 + extra, "R", 1, other, text)
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def invented_conversations(seed, n):
    """Made-up turns with every kind of fault."""
    rng = random.Random(seed)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", "under"]
    texts = ["Hi.", "Yes!", "no end", " \n", "", "Why?\t", "é", "So.\n"]
    return {
        c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 8))] for c in range(n)
    }


def test_reports_match_a_search_over_all_edits(spark):
    talks = invented_conversations(2, 700)
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    rows = [(c, *t, 5) for c, turns in talks.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost int").repartition(7)
    got = {r[0]: tuple(r[1:]) for r in conversations.conversation_reports(table).collect()}
    assert len(got) == len(talks)
    for c, turns in talks.items():
        assert got[c] == plain_report(turns), turns
    assert conversations.conversation_reports(table.limit(0)).count() == 0


def test_repaired_turns_are_well_formed(spark):
    talks = invented_conversations(3, 60)
    table = spark.createDataFrame([(c, *t) for c, turns in talks.items() for t in turns], "conv_id int, turn int, role string, text string")
    reports = {r["conv_id"]: r for r in conversations.conversation_reports(table).collect()}
    lines = {}
    for r in sorted(conversations.repaired_turns(table).collect()):
        lines.setdefault(r["conv_id"], []).append(r)
    for c, report in reports.items():
        turns = lines.get(c, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in turns))
        assert "".join(t["edit"] for t in turns) == report["audit"].replace("D", "")
        assert hashlib.sha256("\n".join(f"{t['role']}:{t['text']}" for t in turns).encode()).hexdigest() == report["repaired_sha256"]


def test_null_roles_and_texts_count_as_empty(spark):
    table = spark.createDataFrame([(1, 0, None, None), (1, 1, "user", "Hi.")], "conv_id int, turn int, role string, text string")
    row = conversations.conversation_reports(table).first()
    assert (row["blank"], row["illegal"], row["cost"], row["audit"]) == (1, 1, 5, "DKI")


def test_a_long_conversation_is_spilled(monkeypatch):
    turns = invented_conversations(9, 1)[0] * 40
    turns = [(i, role, text) for i, (_, role, text) in enumerate(turns)]

    def report():
        talk, seen = conversations.Conversation(1), set()
        for turn, role, text in turns:
            visible = text.rstrip(" \t\n\x0b\x0c\r")
            talk.add(turn, role, text, (role, text) in seen, visible[-1] in ".!?" if visible else None)
            seen.add((role, text))
        return next(conversations._report(talk)), talk.turns.file

    (whole, file) = report()
    assert file is None
    monkeypatch.setattr(conversations, "ITEMS_AT_ONCE", 7)
    (spilled, file) = report()
    assert file is not None and spilled == whole
