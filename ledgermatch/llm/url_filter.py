"""Allowing or blocking web pages by URL rules.

A site rule such as ``example.com/en/`` covers a host with its subdomains and
every path that starts with the rule's. A word rule blocks or allows hosts that
hold a word. Rules are regular expressions over host and path, but a URL is only
matched against few of them: each rule is filed under the literal token that is
rarest among all URLs, and a URL's own tokens fetch the rules to try.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import ship_package

_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    by_site: bool


def site_rule(site: str, verdict: str) -> UrlRule:
    """``site`` is a host, a slash and the start of a path."""
    host, slash, path = site.partition("/")
    whole = site if not path or path.endswith("/") else site[:site.rindex("/") + 1]
    return UrlRule(site, verdict, r"(?:[^/]*\.)?" + re.escape(site), tuple(_TOKEN.findall(whole.lower())), True)


def word_rule(word: str, verdict: str) -> UrlRule:
    return UrlRule(word, verdict, rf"[^/]*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,), False)


SITE_RULES = (
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
)
#: Words in host names of gambling, pharmacy, adult, advertising and link-farm sites.
WORD_RULES = tuple(word_rule(w, "block") for w in (
    "adult", "ads", "adserver", "bets", "betting", "casino", "escort", "farm", "gambling", "jackpot",
    "lottery", "pills", "poker", "porn", "spam", "torrent", "viagra", "warez", "xxx"))


def _location(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


class RuleIndex:
    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self.by_token: dict[str, list[UrlRule]] = {}
        self.always: list[UrlRule] = []
        self.compiled = lru_cache(100_000)(re.compile)     # most rules of a long list are never tried
        for rule in rules:
            if rule.tokens:
                rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t))
                self.by_token.setdefault(rarest, []).append(rule)
            else:
                self.always.append(rule)

    def judge(self, host: str, path: str) -> tuple[str | None, str, str | None]:
        """The longest site rule that fits, the verdict, and the word rule that
        gave it where no site rule fits. Without any rule: allow."""
        place = host + path
        tried = [*self.always, *(r for t in set(_TOKEN.findall(place.lower())) for r in self.by_token.get(t, ()))]
        fits = [rule for rule in tried if self.compiled(rule.pattern).match(place)]
        best = max(fits, key=lambda r: (r.by_site, len(r.name), r.name), default=None)
        if best is None:
            return None, "allow", None
        return (best.name, best.verdict, None) if best.by_site else (None, best.verdict, best.name)


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES + WORD_RULES,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: the id, ``host``, ``path``, the site ``rule``
    that decided (or null), the ``verdict`` and the ``word`` that decided where no
    site rule did. A null URL or one without ``://`` has empty host and path and
    is allowed unless a rule without tokens fits. Repeated rows stay."""
    ship_package(pages.sparkSession)
    host, path = _location(F.col("_url"))
    located = (pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
               .select("_id", host.alias("host"), path.alias("path")))
    spark = pages.sparkSession
    literals = spark.createDataFrame(pd.DataFrame({"token": sorted({t for r in rules for t in r.tokens})}, dtype=object),
                                     "token string")
    # One count per literal of the rules, whatever the number of pages.
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    counts = dict(map(tuple, located.select(F.explode(tokens).alias("token")).join(F.broadcast(literals), "token")
                      .groupBy("token").count().collect()))
    shared = spark.sparkContext.broadcast((tuple(rules), counts))

    @F.pandas_udf("rule string, verdict string, word string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(*shared.value)
        for hosts, paths in batches:
            yield pd.DataFrame([index.judge(h, p) for h, p in zip(hosts, paths)],
                               columns=["rule", "verdict", "word"], dtype=object)

    return (located.withColumn("_judged", judge("host", "path"))
            .select(F.col("_id").alias(id_col), "host", "path", "_judged.rule", "_judged.verdict", "_judged.word"))
