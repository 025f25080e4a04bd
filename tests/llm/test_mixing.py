"""Shares of sources against a plain water-filling, and the words actually taken."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orebody.llm.source_mixing import draw_mixture, plan_mixture, source_sizes, water_fill


def plain_shares(sizes, weights, total, epochs):
    caps = {s: epochs * n for s, n in sizes.items()}
    full = {}
    while True:
        rest = [s for s in sizes if s not in full]
        weight = sum(weights[s] for s in rest)
        share = {s: (total - sum(full.values())) * weights[s] / weight for s in rest} if rest else {}
        over = {s: caps[s] for s in rest if share[s] > caps[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("seed", range(5))
def test_shares_equal_plain_water_filling(spark, seed):
    chance = random.Random(seed)
    sizes = {f"s{i}": chance.randint(0, 1000) for i in range(12)}
    weights = {s: chance.choice((1.0, 2.0, 5.0)) for s in sizes}
    total = 1.5 * sum(sizes.values())
    table = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, size long, weight double")
    got = {r.source: r.target for r in water_fill(table, total, "size", "weight", 2.0).collect()}
    assert got == pytest.approx(plain_shares(sizes, weights, total, 2.0))


def test_words_taken_come_near_their_targets(spark):
    chance = random.Random(8)
    rows = [(i, chance.choice(["a", "b", "c", None, ""]), "w " * chance.randint(0, 40), 7) for i in range(900)]
    rows += [(None, "a", None, 7), (5, None, "x y", 7), (5, None, "x y", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    weighted = source_sizes(docs).withColumn("weight", F.when(F.col("source") == "a", 5.0).otherwise(1.0))
    planned = plan_mixture(docs, weighted, ratio=1.5).cache()
    assert planned.count() == len(rows)
    taken, target = defaultdict(int), {}
    for r in planned.collect():
        taken[r.source] += r.size * r.repeats
        target[r.source] = r.target
        assert r.repeats <= 2 and r.target <= 2 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert sorted(map(tuple, plan_mixture(docs, weighted, ratio=1.5).collect()), key=repr) == sorted(map(tuple, planned.collect()), key=repr)
    drawn = draw_mixture(planned)
    assert drawn.count() == planned.agg(F.sum("repeats")).first()[0]


@pytest.mark.parametrize("seed", range(4))
def test_short_documents_close_the_gap_of_a_long_one(spark, seed):
    rows = [(i, "a", "w " * (3000 if i % 100 == 0 else 1 + i % 30)) for i in range(2000)] + [(5000 + i, "b", "w " * 9) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weighted = source_sizes(docs).withColumn("weight", F.lit(1.0))
    found = plan_mixture(docs, weighted, ratio=0.7, seed=seed).groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"), F.max("repeats").alias("most")
    )
    # Half of a long document would be 1,500 words; short ones hold 30,000, enough on either side.
    assert all(abs(r.taken - r.target) <= 250 and r.most <= 2 for r in found.collect())


def test_empty_table_and_missing_weights(spark):
    docs = spark.createDataFrame([(1, "a", "x y z")], "doc_id long, source string, text string")
    weighted = source_sizes(docs).withColumn("weight", F.lit(None).cast("double"))
    assert plan_mixture(docs, weighted, ratio=1.0).first().repeats == 0
    none = docs.limit(0)
    assert plan_mixture(none, source_sizes(none).withColumn("weight", F.lit(1.0)), ratio=1.5).count() == 0
