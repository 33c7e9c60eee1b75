"""Personal data in texts: strict patterns, and weakly supervised additions to them.

E-mail addresses, IP addresses, card and phone numbers that pass strict patterns are
always reported. Looser candidates (numbers in other layouts, spelled-out addresses) are
judged by labelers that nobody has checked by hand:

* layout: a regular expression for the usual ways to write such a thing;
* check: the checksum, range or number of digits;
* gazetteer: known card issuers, calling codes and top-level domains;
* context: a telling word just before.

Each votes yes, no or abstains. Expectation-maximisation over the counts of all vote
patterns estimates how reliable each labeler is for each kind and how likely each pattern
is true, with the strict matches as known cases; a logistic classifier on votes and traits
of the span then learns from these estimates and decides. Votes and traits have few
values, so the whole corpus is learned from as one small table of counts.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import add_columns, stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_NUMBER = re.compile(r"(?<![\w.+])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w.]?[0-9A-Za-z])")
_LOOSE_EMAIL = re.compile(r"\b[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,4}")
_LAYOUTS = {
    "email": re.compile(r"[\w.+-]+ ?[(\[]at[)\]] ?[\w-]+ ?[(\[]dot[)\]] ?\w+|\S+@\S+"),
    "ip": re.compile(r"[0-9.]{7,15}"),
    "card": re.compile(r"[0-9]{15,16}|(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"),
    "phone": re.compile(r"(?:\+?[0-9]{1,3}[ .-])?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}"),
}
#: Top-level domains besides the two-letter ones of countries.
_DOMAINS = (
    "com org net edu gov mil int info biz name pro aero coop jobs mobi museum travel tel cat asia post app dev cloud online site "
    "store shop blog tech space website agency company digital email network solutions systems media news world life live today "
    "group team work works school academy university bank finance legal health care club design studio photo art music"
).split()
#: First digits of card numbers by issuer (the networks' published ranges).
_ISSUERS = (
    r"4|5[1-5]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|3[47]|30[0-5]|3095|3[689]|35(?:2[89]|[3-8])|6011|64[4-9]|65|62|220[0-4]|50|5[6-8]|6304|67"
)
#: International calling codes, by world zone, and the 0 of numbers within a country.
_CALLING_CODES = (
    r"0|1|2(?:0|1[1-368]|2|3|4|5[0-8]|6[0-9]|7|9[0178])|3(?:[0-469]|5|7[0-8]|8[0-25-79])|4(?:[013-9]|2[013])|5(?:0|[1-8]|9)|6(?:[0-6]|7[02-9]|8|9[0-2])"
    r"|7|8(?:[1246]|5[02356]|8[06])|9(?:[0-58]|6[0-8]|7[0-7]|9[2-68])"
)
_KNOWN = {
    "email": re.compile(rf".*\b(?:{'|'.join(_DOMAINS)}|[a-z][a-z])$", re.I | re.S),
    "ip": re.compile(r"(?!0|10\.|127\.|22[4-9]|2[3-5][0-9]).*", re.S),
    "card": re.compile(_ISSUERS),
    "phone": re.compile(rf"\+?\(?(?:{_CALLING_CODES})"),
}
_CUES = {
    "email": re.compile(r"mail|contact|kontakt|correo|write to", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|master|amex|karte|carte|tarjeta|credit", re.I),
    "phone": re.compile(r"phone|\btel|call|fax|mobil|handy|telefon|whatsapp", re.I),
}
_FOUND = "array<struct<kind:int,start:int,end:int,strict:boolean,votes:string>>"


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (place in ``KINDS``), start and end of every strict match, by kind and start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:  # from each @ outwards, so that long words without one cost nothing
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _votes(text: str, kind: int, start: int, end: int) -> str:
    """The four labelers' votes (y, n or - to abstain), then traits of the span: separators,
    a letter beside it, and the number of digits in three ranges."""
    name, span = KINDS[kind], text[start:end]
    digits = _digits(span[:80])
    check = {"email": None, "ip": True, "card": _luhn(digits), "phone": 9 <= len(digits) <= 13}[name]
    votes = [bool(_LAYOUTS[name].fullmatch(span[:200])), check, bool(_KNOWN[name].match(span[:200]))]
    cue = True if _CUES[name].search(text, max(0, start - 40), start) else None
    beside = text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
    traits = "ps"[" " in span or "-" in span] + "fb"[beside] + "sml"[(len(digits) > 9) + (len(digits) > 12)]
    return "".join("-" if v is None else "ny"[v] for v in (*votes, cue)) + traits


def candidates(text: str | None) -> list[tuple[int, int, int, bool, str]]:
    """Strict matches and looser candidates that don't touch one, with votes and traits."""
    if not text or not re.search(r"[0-9@]|[(\[]at[)\]]", text):
        return []
    strict = strict_spans(text)
    taken = sorted((start, end) for _, start, end in strict)
    loose = [(2 if len(_digits(m[0])) > 12 else 3, *m.span()) for m in _LOOSE_NUMBER.finditer(text)]
    loose += [(0, *m.span()) for m in _LOOSE_EMAIL.finditer(text)] if "at" in text else []
    found, at = [(k, a, b, True) for k, a, b in strict], 0
    for kind, start, end in sorted(loose, key=lambda s: s[1]):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            found.append((kind, start, end, False))
    return [(*f, _votes(text, *f[:3])) for f in found]


def estimate_truth(counts: dict[tuple[int, bool, str], int], rounds: int = 50) -> dict[tuple[int, bool, str], float]:
    """How likely the spans of each (kind, strict, votes) are true, by expectation-maximisation
    over the four votes; strict ones are known to be."""
    truth = {p: 1.0 if p[1] else (1 + p[2][:4].count("y")) / (2 + p[2][:4].count("y") + p[2][:4].count("n")) for p in counts}
    for _ in range(rounds):
        seen = defaultdict(lambda: 1.0)  # one imagined case of each
        for (kind, strict, votes), n in counts.items():
            t = truth[kind, strict, votes]
            for true, share in ((True, t), (False, 1 - t)):
                seen[kind, true] += n * share
                for labeler, vote in enumerate(votes[:4]):
                    seen[kind, true, labeler, vote] += n * share
        for p in counts:
            if not p[1]:
                odds = np.log(seen[p[0], True]) - np.log(seen[p[0], False])
                for labeler, vote in enumerate(p[2][:4]):
                    if vote != "-":
                        yes, no = ({v: seen[p[0], true, labeler, v] for v in "yn"} for true in (True, False))
                        odds += np.log(yes[vote] / sum(yes.values())) - np.log(no[vote] / sum(no.values()))
                truth[p] = float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return truth


def accepted_patterns(counts: dict[tuple[int, bool, str], int], least: float = 0.9) -> list[str]:
    """The kind:votes patterns whose loose spans the final classifier takes for true."""
    patterns = sorted(counts)
    if not patterns:
        return []
    truth = estimate_truth(counts)
    names = sorted({(p[0], i, c) for p in patterns for i, c in enumerate(p[2])})
    x = np.array([[float(p[0] == kind and p[2][i] == c) for kind, i, c in names] for p in patterns])
    n, y = np.array([counts[p] for p in patterns], float), np.array([truth[p] for p in patterns])
    weights = np.zeros(len(names))
    for _ in range(30):  # Newton's steps with a small penalty
        score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (n * score * (1 - score))[:, None]).T @ x + np.eye(len(names))
        weights += np.linalg.solve(curve, x.T @ (n * (y - score)) - weights)
    score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return [f"{p[0]}:{p[2]}" for p, s in zip(patterns, score, strict=True) if s >= least and not p[1]]


def find_private_data(docs: DataFrame, text: str = "text", least: float = 0.9) -> DataFrame:
    """``docs`` with ``private``: the spans of personal data in each whole text, an array of
    (``kind``, ``start``, ``end``, ``strict``) by kind and start. Kinds are places in
    ``KINDS``, positions code points, the end exclusive. Null and empty texts have none."""

    def task():
        names = ("kind", "start", "end", "strict", "votes")
        return lambda texts: ([[dict(zip(names, c, strict=True)) for c in candidates(t)] for t in texts],)

    found = stored(add_columns(docs, [text], f"_found {_FOUND}", task), "private-candidates")
    votes = found.select(F.explode("_found").alias("f")).groupBy("f.kind", "f.strict", "f.votes").count().collect()
    accepted = accepted_patterns({(r["kind"], r["strict"], r["votes"]): r["count"] for r in votes}, least)
    taken = F.filter("_found", lambda f: f["strict"] | F.concat_ws(":", f["kind"].cast("string"), f["votes"]).isin(accepted))
    spans = F.array_sort(F.transform(taken, lambda f: F.struct(f["kind"], f["start"], f["end"], f["strict"])))
    return found.select(*[c for c in docs.columns if c != "private"], spans.alias("private"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets. Spans that overlap an
    earlier one are joined with it."""
    names = F.array(*map(F.lit, KINDS))
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def put(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        new = F.concat(done["text"], gap, F.lit("<"), F.get(names, s["kind"]), F.lit(">"))
        return F.struct(
            F.when(s["start"] >= done["at"], new).otherwise(done["text"]).alias("text"), F.greatest(done["at"], s["end"]).alias("at")
        )

    whole = F.aggregate(order, start, put, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
