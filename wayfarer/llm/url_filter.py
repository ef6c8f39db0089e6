"""Blocking web pages by their address: host rules first, then vocabulary.

A rule names a host and a path prefix and decides for the host and all its
subdomains.  Where no rule fits, an Aho-Corasick automaton finds strict and
soft terms between word boundaries in one pass over the address: one strict
term, or several different soft ones, block the page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words of addresses that by themselves mark gambling, adult, drug, piracy and spam sites.
STRICT_TERMS = (
    "adult", "baccarat", "bdsm", "blowjob", "bookmaker", "bukkake", "camgirl", "camgirls", "casino", "casinos", "cialis",
    "cumshot", "deepfake", "escort", "escorts", "fetish", "gambling", "hardcore", "hentai", "hookup", "hookups", "kamagra", "keygen",
    "keygens", "levitra", "milf", "nsfw", "nude", "nudes", "onlyfans", "payday-loan", "payday-loans", "pills",
    "porn", "porno", "pornstar", "pornstars", "roulette", "serialz", "sexcam", "sexcams", "sexshop", "spam", "sportsbook",
    "sportsbooks", "striptease", "swingers", "tramadol", "viagra", "warez", "webcamsex", "xanax", "xxx",
)
# Words that also occur in ordinary addresses; two different ones block.
SOFT_TERMS = (
    "ads", "affiliate", "babes", "backlink", "backlinks", "bet", "bets", "betting", "bingo", "bonus", "cams",
    "cheap", "cheats", "clickbait", "crack", "cracked", "dating", "deal", "erotic", "farm", "forex", "free",
    "giveaway", "hack", "hacks", "jackpot", "keto", "lingerie", "loan", "loans", "lottery", "lotto", "naked",
    "nulled", "odds", "payday", "pharmacy", "poker", "popup", "replica", "sex", "sexy", "slot", "slots", "steroids",
    "torrent", "torrents", "track", "vape", "weightloss", "win", "winner",
)
SOFT_NEEDED = 2
# Terms that a vocabulary file may hold; every task keeps all of them in memory.
MOST_TERMS = 500_000


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule as text and its verdict; null where none fits.

    ``rules`` are ``(verdict, host, path prefix)``, a short list written by
    people, so it becomes one conditional expression.
    """
    name = verdict = F.lit(None).cast("string")
    for decision, rule_host, prefix in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        name = F.when(fits, F.lit(rule_host + prefix)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def read_vocabulary(spark: SparkSession, path: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Strict and soft terms from text files with one term a line.

    A line is ``strict`` or ``soft``, a blank and the term; case does not
    matter.  Empty lines and those that start with ``#`` are skipped, any other
    line is an error.  A term listed as both is strict.
    """
    line = F.trim(F.lower("value"))
    lines = [r[0] for r in spark.read.text(path).select(line.alias("line"))
             .where((F.col("line") != "") & ~F.col("line").startswith("#")).distinct().limit(MOST_TERMS + 1).collect()]
    if len(lines) > MOST_TERMS:
        raise ValueError(f"{path} holds more than {MOST_TERMS} terms")
    terms = {"strict": set(), "soft": set()}
    for text in lines:
        kind, _, term = text.partition(" ")
        if kind not in terms or not term.strip():
            raise ValueError(f"not a term of a vocabulary: {text!r}")
        terms[kind].add(term.strip())
    return tuple(sorted(terms["strict"])), tuple(sorted(terms["soft"] - terms["strict"]))


def term_counter(strict: Iterable[str], soft: Iterable[str]):
    """A column function: distinct strict and distinct soft terms in an address."""
    strict, soft = frozenset(strict), frozenset(soft)

    @F.pandas_udf("strict int, soft int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = ahocorasick.Automaton()
        for term in soft | strict:
            found.add_word(term, term)
        found.make_automaton()
        for urls in batches:
            rows = []
            for url in urls.fillna("").str.lower():
                inside = {term for end, term in found.iter(url)
                          if not url[end + 1:end + 2].isalnum()
                          and not (end >= len(term) and url[end - len(term)].isalnum())} if found else set()
                n = len(inside & strict)
                rows.append((n, len(inside) - n))
            yield pd.DataFrame(rows, columns=["strict", "soft"])

    return count


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url",
               strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
               soft_needed: int = SOFT_NEEDED) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms``.

    ``verdict`` is the fitting rule's, else ``block`` for an address with a
    strict term or ``soft_needed`` different soft ones, else ``allow``.  A null
    or empty address, or one without ``://``, has an empty host and path, fits
    no rule and is still searched for terms.  Of equally long fitting rules the
    last in order of verdict, host and path wins.  Columns of ``pages`` that have
    one of the new names are replaced.
    """
    url = F.col(url_col)
    host, path = url_host(url), url_path(url)
    rule, ruled = fitting_rule(host, path, rules)
    judged = pages.withColumn("__terms", term_counter(strict, soft)(url)).withColumns(
        {"__host": host, "__path": path, "__rule": rule, "__ruled": ruled})
    by_terms = F.when((F.col("__terms.strict") > 0) | (F.col("__terms.soft") >= soft_needed), "block").otherwise("allow")
    new = {"host": F.col("__host"), "path": F.col("__path"), "rule": F.col("__rule"),
           "verdict": F.coalesce("__ruled", by_terms), "strict_terms": F.col("__terms.strict"),
           "soft_terms": F.col("__terms.soft")}
    return judged.select(*[c for c in pages.columns if c not in new], *[v.alias(k) for k, v in new.items()])
