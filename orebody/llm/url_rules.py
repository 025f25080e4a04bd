"""URL rules looked up in a cascade of Bloom filters.

A Bloom filter finds every listed key but also some others. Over a known universe of keys those
others can be listed too: the first filter holds the listed keys, the second the keys it wrongly
finds, the third the listed keys that the second wrongly finds, and so on until none is wrong. A
key is listed if the first filter that misses it is one of the even ones. For every key of the
universe the answer is exact, and looking it up needs no join: the filters reach the tasks as a
few bits per listed key, whatever the size of the corpus.

Rules name a host and a path. A rule fits a URL if the URL's host is the rule's or a subdomain of
it and the URL's path starts with the rule's. The keys tried for a URL are the pairs of one of its
parent domains and a start of its path that have the shape (number of labels, length of path) of
some rule; the longest that is listed decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orebody.llm.text import drop_names
from orebody.session import stage

RESULTS = ["host", "path", "rule", "verdict"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Level:
    """One filter: ``words`` is a one-row frame with an array of 64-bit words."""

    words: DataFrame
    bits: int
    hashes: int
    seed: int

    def finds(self, key: Column) -> Column:
        words = self.words.scalar()
        hits = []
        for i in range(self.hashes):
            at = F.pmod(F.xxhash64(F.lit(self.seed + i), key), F.lit(self.bits))
            word = F.element_at(words, (F.shiftright(at, 6) + 1).cast("int"))
            hits.append(F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return reduce(lambda a, b: a & b, hits)


def _filter(keys: DataFrame, count: int, rate: float, seed: int) -> Level:
    """A filter of ``count`` keys that wrongly finds about ``rate`` of the others."""
    hashes = max(1, round(-math.log2(rate)))
    bits = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
    places = F.array(*[F.pmod(F.xxhash64(F.lit(seed + i), "key"), F.lit(bits)) for i in range(hashes)])
    set_bits = keys.select(F.explode(places).alias("at")).select(
        F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bits")
    )
    blank = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = set_bits.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    packed = filled.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("all")).select(F.col("all.bits").alias("words"))
    return Level(stage(packed, reliable=True), bits, hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the keys of ``listed`` from all other keys of ``universe``.

    Both frames have a column ``key``; repeated and null keys add nothing. The first filter is
    sized so that it wrongly finds about as many keys as are listed; each later one halves what
    is left. An empty list gives an empty cascade.
    """
    inside = stage(listed.select("key").where("key is not null").distinct(), reliable=True)
    count = inside.count()
    if not count:
        return []
    outside = universe.select("key").where("key is not null").distinct().join(inside, "key", "left_anti")
    outside = stage(outside, reliable=True)
    others = outside.count()
    rate = min(0.5, max(1e-9, count * math.sqrt(0.5) / max(1, others)))
    levels, held, rest = [], inside, outside
    while count:
        levels.append(_filter(held, count, rate, seed=1000 * len(levels)))
        wrong = stage(rest.where(levels[-1].finds(F.col("key"))), reliable=True)
        held, rest, count, rate = wrong, held, wrong.count(), 0.5
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether a key of the cascade's universe is listed (false for a null key)."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(levels[i].finds(key), answer).otherwise(F.lit(i % 2 == 1))
    return key.isNotNull() & answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _candidates(shapes: list[tuple[int, int]]) -> list[Column]:
    """A row's key for each rule shape, null where its host or path is too short."""
    keys = []
    for labels, length in shapes:
        key = F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
        keys.append(F.when((_labels(F.col("host")) >= labels) & (F.length("path") >= length), key))
    return keys


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); rules with a null
    are ignored, and of two equal rules that disagree the blocking one holds. ``rule`` is the
    longest fitting rule's host and path written together, or null, and ``verdict`` its verdict,
    or ``otherwise``. Null and malformed URLs have an empty host and path. Columns of ``pages``
    named like a result column are replaced; every row stays.
    """
    listed = stage(
        rules.dropna(subset=["host", "path", "verdict"])
        .select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
        .select(F.concat("host", "path").alias("key"), "verdict", _labels(F.col("host")).alias("labels"), F.length("path").alias("length")),
        reliable=True,
    )
    # As few as there are kinds of rules: two numbers each.
    shapes = sorted((r["labels"], r["length"]) for r in listed.select("labels", "length").distinct().collect())
    host, path = url_parts(F.col(f"`{url_column}`"))
    kept = drop_names(pages, [c for c in RESULTS if c != url_column])
    parts = kept.withColumns({"host": host, "path": path})
    keys = _candidates(shapes)
    if not keys:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    tried = parts.select("host", "path").distinct().select(F.explode(F.array(*keys)).alias("key"))
    known = build_cascade(listed, tried)
    blocking = build_cascade(listed.where("verdict = 'block'"), listed)
    found = [F.when(is_listed(known, key), F.struct(F.length(key).alias("length"), key.alias("key"))) for key in keys]
    longest = F.greatest(*found) if len(found) > 1 else found[0]
    judged = parts.withColumn("rule", longest["key"])
    verdict = F.when(is_listed(blocking, F.col("rule")), F.lit("block")).when(F.col("rule").isNotNull(), F.lit("allow"))
    return judged.withColumn("verdict", F.coalesce(verdict, F.lit(otherwise)))
