"""Allow and block rules for URLs, looked up by their rarest literal token.

A rule is a regular expression with the literal tokens that any address it fits must
hold. Each rule is filed under the one of its tokens that the fewest addresses have. The
tokens of an address fetch the rules filed under them, and only those are run as regular
expressions, so most addresses run none or few of a long list. SQL expressions alone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_APART = "[^\\p{L}\\p{N}]+"
_COLUMNS = "rule string, pattern string, tokens array<string>, verdict string, site boolean"

#: Words and phrases of adult, gambling, piracy and spam addresses; an address with one of them is blocked.
BLOCKED_WORDS = (
    "adult", "adult dating", "erotic", "escort", "escorts", "fetish", "hentai", "hookup", "live sex", "milf", "nsfw", "nude", "nudes", "porn", "porno",
    "sex cams", "sex chat", "sex videos", "xxx",
    "bets", "betting odds", "bingo bonus", "blackjack", "bookmaker", "casino", "casinos", "free spins", "gambling", "jackpot", "online poker", "poker bonus",
    "roulette", "slots", "sports betting",
    "crack download", "cracked", "free movies", "full movie free", "keygen", "movie torrent", "nulled", "serial key", "torrents", "warez",
    "ads", "binary options", "buy backlinks", "buy followers", "cheap pills", "cheap viagra", "cialis", "clickbait", "crypto giveaway", "diet pills",
    "earn money fast", "essay writing service", "fake id", "free gift card", "get rich quick", "instant loan", "levitra", "make money online", "miracle cure",
    "no credit check", "payday", "payday loan", "pharmacy online", "pills", "replica watches", "spam", "viagra", "weight loss pills", "work from home jobs",
)


def site_rule(rule: str, verdict: str) -> tuple:
    """A rule like ``example.org/en/``: a host, its subdomains, and paths that start so."""
    host, _, path = rule.partition("/")
    whole = re.split(r"[\W_]+", f"{host.lower()}/{path.lower()}")[:-1]  # the last may be the start of a longer one
    return rule, rf"^(?:[^/]*\.)?{re.escape(host.lower())}/{re.escape(path)}", [t for t in whole if t], verdict, True


def word_rule(words: str, verdict: str = "block") -> tuple:
    """A rule on lower-case words that follow each other anywhere in the address."""
    tokens = words.split(" ")
    phrase = "[^\\p{L}\\p{N}]+".join(map(re.escape, tokens))
    return words, rf"(?iu)(?<![\p{{L}}\p{{N}}]){phrase}(?![\p{{L}}\p{{N}}])", tokens, verdict, False


def rule_table(spark: SparkSession, rules: Sequence[tuple]) -> DataFrame:
    """The table of rules that ``judge_urls`` takes."""
    if bad := [r[0] for r in rules if not r[2]]:
        raise ValueError(f"no whole literal token to file these rules under: {bad}")
    return spark.createDataFrame(list(rules), _COLUMNS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: from the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased. Path:
    from there to ``?``, ``#`` or the end. Both are empty without ``://`` and for null."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, "(?s)^.*?://(.*)$", 1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``word`` and ``verdict``.

    The longest site rule that fits gives ``rule`` and the verdict. Without one, a word
    rule that fits gives ``word`` and the verdict (``block`` before others); else it is
    ``allow``. An empty table gives an empty one. Null URLs and those without ``://`` have an empty host and path and are
    allowed. Columns of ``pages`` with these names are replaced; repeated rows stay.
    """
    host, path = host_and_path(F.col(url))
    made = ("host", "path", "rule", "word", "verdict")
    parts = pages.select(*[c for c in pages.columns if c not in made], host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    addresses = parts.select(address.alias("address")).where("address <> ''").distinct()
    tokens = addresses.select("address", F.explode(F.array_distinct(F.split(F.lower("address"), _APART))).alias("token"))
    own = rules.select("*", F.explode("tokens").alias("token"))
    seen = tokens.join(F.broadcast(own.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("n"))
    filed = own.join(seen, "token", "left").groupBy("rule", "pattern", "verdict", "site").agg(
        F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")
    )
    fits = tokens.join(filed, "token").where(F.expr("address rlike pattern"))
    best = fits.groupBy("address").agg(
        F.max(F.when(F.col("site"), F.struct(F.length("rule").alias("n"), "rule", "verdict"))).alias("site"),
        F.max(F.when(~F.col("site"), F.struct((F.col("verdict") == "block").alias("n"), "rule", "verdict"))).alias("other"),
    )
    return parts.join(best, address == best["address"], "left").select(
        *parts.columns,
        F.col("site.rule").alias("rule"),
        F.when(F.col("site").isNull(), F.col("other.rule")).alias("word"),
        F.coalesce("site.verdict", "other.verdict", F.lit("allow")).alias("verdict"),
    )
