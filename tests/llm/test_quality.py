"""Quality rules against plain counting; the quality model on made-up labelled texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orebody.llm.quality_model import FactorisationMachine, fit_quality_model, score_quality
from orebody.llm.quality_rules import POLICIES, RULES, ablation, apply_policy, measure_text, policy_mask, rule_ledger

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    repeats = sum(bool(WORDS.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


TEXTS = [
    None, "", " \n \n", "a", "a b c a b c", "a a a a", "x\nx\n\n\n \n \nx", "É ß | <b> é\u00a0é\x1cz", "a b c d a b c e a b c",
    "line one\nline two\nline one\nline one ", "ΑΒΓ ǅ ŉ", " ".join("abcd" * 40),
]


@pytest.mark.parametrize("text", TEXTS)
def test_measures_equal_plain_counts(text):
    assert measure_text(text.encode() if text is not None else None)[:5] == plain_measures(text)


def test_ledger_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, "short"), (3, good.upper()), (4, " ".join(w + "###" for w in good.split())), (5, None), (5, None), (None, "a b c " * 40)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, kept string")
    ledger = rule_ledger(docs)
    kept = apply_policy(ledger, POLICIES["v1"])
    assert [r.doc_id for r in kept.where("kept").collect()] == [1]
    assert kept.count() == len(rows)
    base = apply_policy(ledger, POLICIES["base"]).where("kept")
    assert sorted(r.doc_id for r in base.collect()) == [1, 3, 4]
    effects = {r.rule: (r.failed, r.only, r.documents) for r in ablation(ledger, POLICIES["v1"]).collect()}
    bits = [r.failures for r in ledger.collect()]
    for i, rule in enumerate(RULES):
        assert effects[rule.name] == (sum(b >> i & 1 for b in bits), sum(b == 1 << i for b in bits), len(bits))
    assert policy_mask(POLICIES["v1"]) == (1 << len(RULES)) - 1
    assert rule_ledger(docs.limit(0)).count() == 0


def test_pair_score_equals_the_sum_over_all_pairs():
    chance = np.random.default_rng(1)
    machine = FactorisationMachine(0.3, chance.normal(size=9), chance.normal(size=(9, 4)))
    places, values = np.array([0, 3, 4, 8]), np.array([0.5, 1.0, -0.3, 0.2])
    z = 0.3 + machine.linear[places] @ values
    for i in range(4):
        for j in range(i):
            z += values[i] * values[j] * (machine.factors[places[i]] @ machine.factors[places[j]])
    assert machine.score(places, values) == pytest.approx(1 / (1 + np.exp(-z)))


def test_model_separates_held_out_texts(spark):
    """Made-up texts: good ones are plain words, bad ones are shouted or full of symbols."""
    chance, rows = random.Random(2), []
    for i in range(400):
        words = chance.choices([f"w{j}" for j in range(300)], k=chance.randint(5, 80))
        good = i % 3 != 0
        rows.append((i, " ".join(words) if good else " ".join(chance.choice((w.upper() + "!!", w + "###")) for w in words), int(good)))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(None, 1), (7, None)], "doc_id long, quality int")
    scored = {r.doc_id: (r.score, r.predicted) for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    held_out = [(scored[i][1], q) for i, _, q in rows if i >= 300]
    assert sum(a == b for a, b in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 and p == (s >= 0.7) for s, p in scored.values())


def test_model_with_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", 5), (1, "", 5), (2, "a " * 9000, None)], "doc_id long, text string, n_chars long")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for labels, expected in ((none, 0.5), (spark.createDataFrame([(1, 1)], none.schema), 1.0)):
        model = fit_quality_model(docs, labels, metadata=("n_chars",))
        scores = [r.score for r in score_quality(docs, model, metadata=("n_chars",)).collect()]
        assert scores == pytest.approx([expected] * 4)
    assert score_quality(docs.limit(0), model).count() == 0
    assert score_quality(docs.withColumn("predicted", F.lit(3)), model).columns.count("predicted") == 1
