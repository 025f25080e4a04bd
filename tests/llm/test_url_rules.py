"""URL verdicts and the filter cascade against direct look-ups."""

import random
import re

from pyspark.sql import functions as F

from orebody.llm.url_rules import build_cascade, is_listed, judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def plain_verdict(url, rules):
    """Host, path, longest fitting rule and verdict, rule by rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_a_rule_by_rule_check(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "xcom", "com", "b.net", "net", "c.org", "notexample.com", ""]
    tails = ["", "/", "/en", "/en/", "/en/x?q=/es/", "/es/1#top", "/fr/", "?a=/en/", "#/en/", "/ES/", "//en/"]
    urls = [f"https://{h}{t}" for h in hosts for t in tails]
    urls += [None, "", "no scheme", "a://b://c.com/en/", "http://É.com/", "http://x.com/en/\nnext", urls[0], urls[0]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES + [(None, "/", "block"), ("org", None, "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u, RULES) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    rules = spark.createDataFrame(RULES, none.schema)
    assert [(r.rule, r.verdict) for r in judge_urls(pages, none, otherwise="block").collect()] == [(None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_of_equal_rules_the_blocking_one_holds(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("com", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages, rules).first().verdict == "block"


def test_cascade_is_exact_over_its_universe(spark):
    chance = random.Random(3)
    keys = [f"host{i}.example/" for i in range(6000)]
    listed = set(chance.sample(keys, 500))
    universe = spark.createDataFrame([(k,) for k in keys + keys[:50] + [None]], "key string")
    levels = build_cascade(spark.createDataFrame([(k,) for k in sorted(listed)], "key string"), universe)
    assert len(levels) > 1
    found = universe.where(is_listed(levels, F.col("key"))).distinct().collect()
    assert {r.key for r in found} == listed
