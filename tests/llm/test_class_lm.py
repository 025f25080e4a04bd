"""The class language model: counts against plain counting, probabilities that sum to one."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from orebody.llm.class_lm import END, fit_class_model, score_texts, tokens_of


def made_up_texts(n=240):
    """Two made-up languages that never mix within a text, so the previous word tells the next one's."""
    chance = random.Random(4)
    return [" ".join(chance.choices([f"{'ab'[i % 2]}{j}" for j in range(40)], k=30)) for i in range(n)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("frequent", [1000, 20])
def test_base_score_equals_the_formula(spark, frequent):
    """With few frequent words the rest meet their counts in the join; the result is the same."""
    train = made_up_texts(60) + [None, "", "A a\u00a0 A"]
    tested = ["a1 b2 b2 new", None, "", "A1 a1\tB3", "new new a1", "a1 b2 b2 new"]
    model = fit_class_model(frame(spark, train), classes=4, vocabulary=10, frequent=frequent)
    counts = Counter(t for text in train for t in tokens_of((text or "").encode()))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.total, model.distinct) == (total, distinct)
    got = {r.doc_id: r for r in score_texts(frame(spark, tested), model).collect()}
    assert len(got) == len(tested)
    for i, text in enumerate(tested):
        tokens = tokens_of((text or "").encode())
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert got[i].base_score == pytest.approx(base)
        assert got[i].train_tokens == total and got[i].score < 0


def test_probabilities_after_each_class_sum_to_one(spark):
    model = fit_class_model(frame(spark, made_up_texts(60)), classes=5, vocabulary=30, frequent=1000)
    counts = Counter(t for text in made_up_texts(60) for t in tokens_of(text.encode()))
    places = np.array([model.words[t] for t in counts] + [len(model.log_count)])
    within = 10 ** model.emission[places]
    for row in 10**model.transition:
        assert (row[model.class_of[places]] * within).sum() == pytest.approx(1)


def test_classes_beat_single_words_on_held_out_texts(spark):
    texts = made_up_texts()
    model = fit_class_model(frame(spark, texts[:200]), classes=4)
    language = {of: {w[:1] for w, i in model.words.items() if model.class_of[i] == of and w != END} for of in range(4)}
    assert all(len(found) <= 1 for found in language.values())
    rows = score_texts(frame(spark, texts[200:]), model).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 0.25 * 30 * len(rows)


@pytest.mark.parametrize("frequent", [1000, 30])
def test_words_outside_the_vocabulary_join_the_classes(spark, frequent):
    """Only 21 of 81 words are clustered; the others' classes tell the languages apart all the same."""
    texts = made_up_texts()
    model = fit_class_model(frame(spark, texts[:200]), classes=4, vocabulary=21, frequent=frequent)
    of = {w: int(model.class_of[i]) for w, i in model.words.items()} | {r.word: r["class"] for r in model.others.collect()}
    of = {bytes(w): c for w, c in of.items()}
    assert len(of) == 81 and max(of.values()) < 4
    assert not {c for w, c in of.items() if w[:1] == b"a"} & {c for w, c in of.items() if w[:1] == b"b"}
    rows = score_texts(frame(spark, texts[200:]), model).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 0.25 * 30 * len(rows)


def test_joined_classes_score_like_shipped_ones(spark):
    texts = made_up_texts(60)
    tested = frame(spark, texts[:5] + ["new a1 new new b2", "", None])
    scores, shipped = [], []
    for frequent in (1000, 30):
        model = fit_class_model(frame(spark, texts), classes=4, vocabulary=10, frequent=frequent)
        shipped.append(len(model.words))
        scores.append([r.score for r in score_texts(tested, model).orderBy("doc_id").collect()])
    assert 10 <= shipped[1] < shipped[0]
    assert scores[0] == pytest.approx(scores[1])


def test_empty_tables(spark):
    empty = frame(spark, ["x"]).limit(0)
    model = fit_class_model(empty)
    assert [r.n_known for r in score_texts(frame(spark, ["a b", None]), model).collect()] == [0, 0]
    assert score_texts(empty, model).count() == 0
