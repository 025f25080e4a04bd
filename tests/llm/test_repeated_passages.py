"""Removed repeats against a table of all strings, and suffix arrays against plain ones. Texts are made up."""

import random

import numpy as np
import pytest

from orebody.llm import repeated_passages
from orebody.llm.repeated_passages import longest_previous, remove_repeats, suffix_order


def plain_removal(docs, size):
    rows = [(i, (t or "").encode()) for i, t in docs]
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in rows:
        for a in range(len(text) - size + 1):
            s = text[a : a + size]
            first[s] = min(order(i), first.get(s, float("inf")))
    for i, text in rows:
        gone = bytearray(len(text))
        for a in range(len(text) - size + 1):
            if first[text[a : a + size]] < order(i):
                gone[a : a + size] = b"\1" * size
        runs = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        yield i, len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)


@pytest.mark.parametrize("size", [24, 50])
@pytest.mark.parametrize("held", [1 << 16, 300])
def test_removal_equals_a_table_of_all_strings(spark, monkeypatch, size, held):
    """Copies, a passage in very many texts, repeats within a text, texts longer than a part."""
    monkeypatch.setattr(repeated_passages, "_TEXT_HELD", held)
    monkeypatch.setattr(repeated_passages, "PACK_BYTES", 2000)
    chance = random.Random(size)
    word = lambda: "".join(chance.choices("aeioubé\0", k=chance.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (6, 9, 12, 30)]
    docs = [(i, " ".join(chance.choice(passages) if chance.random() < 0.1 else word() for _ in range(chance.randint(0, 60)))) for i in range(70)]
    docs += [(100 + i, docs[i % 5][1]) for i in range(20)] + [(200, "ab" * 200), (201, "ab" * 90), (202, "ba" * 12)]
    docs += [(None, docs[3][1]), (None, docs[3][1]), (3, docs[3][1]), (4, docs[60][1]), (-1, None), (-2, ""), (-3, passages[3])]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), min_bytes=size).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=repr) == sorted(plain_removal(docs, size), key=repr)


def test_no_texts(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order_and_longest_previous_match():
    chance = random.Random(2)
    data = bytes(chance.choices(b"ab\xff", k=600))
    starts, depth = np.arange(560), 30
    documents = np.array([chance.randrange(40) for _ in starts])
    order, common = suffix_order(np.frombuffer(data + bytes(8), np.uint8), starts, documents, depth)
    expected = sorted(range(560), key=lambda s: (data[s : s + depth], documents[s]))
    assert [(data[s : s + depth], documents[s]) for s in order] == [(data[s : s + depth], documents[s]) for s in expected]

    def match(a, b):
        return next((i for i in range(depth) if data[a + i] != data[b + i]), depth)

    assert common[1:].tolist() == [match(a, b) for a, b in zip(order[1:], order[:-1])]
    best = [max((match(a, b) for b in order if documents[b] < documents[a]), default=0) for a in order]
    assert longest_previous(documents[order], common, 4).tolist() == [b if b >= 4 else 0 for b in best]
