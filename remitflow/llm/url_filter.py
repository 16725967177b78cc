"""Blocking of URLs by prefix rules and by a list of hosts, without joins.

The list is kept as a cascade of Bloom filters. The first level holds the listed
hosts, the second the hosts of the corpus that the first takes for listed by
mistake, the third the listed hosts that the second takes for mistakes, and so
on until no mistake is left. As the levels are built over all hosts of the
corpus, membership is exact for each of them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from remitflow.session import reliable_checkpoint

BITS_PER_KEY = 8
HASHES = 4
#: 64-bit words of one level that may be sent with the plan: 2 MB, for some two million listed hosts.
MOST_WORDS = 1 << 18


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none fits.

    A rule like ``example.org/en/`` fits the host and its subdomains where the
    path starts with ``/en/``.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        site, slash, rest = text.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + rest))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _places(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * words)) for i in range(HASHES)]


def _holds(bits: np.ndarray, key: Column, level: int) -> Column:
    table, found = F.lit(bits), F.lit(True)
    for place in _places(key, level, len(bits)):
        word = F.get(table, F.floor(place / 64).cast("int"))
        found = found & (F.getbit(word, F.pmod(place, F.lit(64)).cast("int")) == 1)
    return found


def _level(keys: DataFrame, level: int, count: int) -> np.ndarray:
    words = math.ceil(count * BITS_PER_KEY / 64)
    place = F.explode(F.array(*_places(F.col("key"), level, words)))
    masks = (
        keys.select(place.alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("mask"))
    )
    bits = np.zeros(words, np.int64)
    for row in masks.collect():
        bits[row["word"]] = row["mask"]
    return bits


def build_cascade(keys: DataFrame) -> list[np.ndarray] | None:
    """Levels for ``keys`` (key, listed), which holds every key once.

    None if a level would outgrow MOST_WORDS. Every level is sized by the count
    of its keys, which is taken first.
    """
    levels: list[np.ndarray] = []
    inside, outside = keys.where("listed"), keys.where("not listed")
    while count := inside.count():
        if count * BITS_PER_KEY > 64 * MOST_WORDS:
            return None
        levels.append(_level(inside, len(levels), count))
        # what this level takes in by mistake is what the next one holds
        inside, outside = outside.where(_holds(levels[-1], F.col("key"), len(levels) - 1)), inside
    return levels


def in_cascade(levels: list[np.ndarray], key: Column) -> Column:
    """Whether a key of the corpus is listed."""
    found = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        found = F.when(_holds(levels[level], key, level), found).otherwise(F.lit(level % 2 == 1))
    return found


def judge_urls(pages: DataFrame, rules: dict[str, str], listed: Column, url: str = "url", keep: str = "page_id") -> DataFrame:
    """(``keep``, host, path, rule, verdict, listed) for every row of ``pages``.

    ``listed`` tells from the column ``host`` whether a host is on the block
    list; it is evaluated once for each host of the corpus. The longest rule
    that fits decides (allow or block), else the list. A url that is null or has
    no ``://`` has an empty host and path. Repeated rows stay.

    A list too long to travel with the plan is applied by an equi join.
    """
    parts = pages.select(keep, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    hosts = reliable_checkpoint(parts.select("host").distinct().select(F.col("host").alias("key"), listed.alias("listed")))
    levels = build_cascade(hosts)
    if levels is None:
        found = hosts.where("listed").select(F.col("key").alias("host"), "listed")
        parts = parts.join(found, "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    else:
        parts = parts.withColumn("listed", in_cascade(levels, F.col("host")))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return parts.select(keep, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_list).alias("verdict"), "listed")
