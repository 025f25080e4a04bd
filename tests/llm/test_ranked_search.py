"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from orebody.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    counted = [(doc, c, sum(c.values())) for doc, text in docs if (c := Counter(terms(text)))]
    n_docs, length = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        found = []
        for doc, c, n in counted:
            m = 25 + 75 * n * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]
            )
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        yield from ((item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("segment_terms", [150, 3_000_000])
def test_ranking_equals_scoring_all_documents(spark, monkeypatch, segment_terms):
    """Many documents with equal scores, common and rare terms, lists of several blocks."""
    monkeypatch.setattr(ranked_search, "SEGMENT_TERMS", segment_terms)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 8)
    chance = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["É", "straße", "THE", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(chance.choices(words, weights, k=chance.choice((3, 12, 60))))) for i in range(400)]
    docs += [(5000 - i, "W1 w2, w3") for i in range(30)] + [(None, "w1 w2 w3"), (7, None), (8, ""), (9, "... !"), (3, "w40 w41"), (3, "w40 w41")]
    items = [(i, " ".join(chance.choices(words, k=12))) for i in range(20)] + [(90, "w1 w1 w2"), (91, None), (92, "unknown"), (93, "w0")]
    got = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=10
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(plain_ranking(docs, items, 10), key=lambda r: r[:2])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0 == ranked_search.rank_documents(docs, items.limit(0)).count()
