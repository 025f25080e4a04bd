"""Roots, likeness and located edits of document fingerprints."""

import hashlib
import re

from pyspark.sql import functions as F

from orebody.llm.merkle import differing_paragraphs, fingerprint_documents, likeness


def compared(spark, left, right):
    docs = spark.createDataFrame([(left, right, 1)], "text string, other string, tree int")
    trees = fingerprint_documents(fingerprint_documents(docs, "text", "tree"), "other", "b")
    a, b = F.col("tree"), F.col("b")
    places = differing_paragraphs(a, b)
    row = trees.select((a["root"] == b["root"]).alias("same"), likeness(a, b).alias("near"), places.alias("places")).first()
    return row.same, row.near, [tuple(p) for p in row.places]


def test_edits_are_located(spark):
    text = "one two three\nfour five six\n\nseven eight\nnine ten\neleven"
    assert compared(spark, text, text) == (True, 1.0, [])
    same, near, places = compared(spark, text, text.replace("nine", "NINE"))
    assert not same and 0 < near < 1 and places == [(1, 1)]
    assert compared(spark, text, text + "\nmore\n\nlast")[2] == [(1, 3), (2, 0)]


def test_a_word_put_in_or_taken_out_leaves_texts_alike(spark):
    words = [f"w{i}" for i in range(120)]
    text = " ".join(words)
    for other in (["new", *words], words[1:], words[:60] + ["new"] + words[60:], words[:60] + words[61:]):
        assert 0.9 < compared(spark, text, " ".join(other))[1] < 1
    assert compared(spark, text, " ".join(f"v{i}" for i in range(120)))[1] == 0


def test_trees_equal_plain_ones(spark):
    """The passages' ends come from Spark's hash of each word; everything above them is computed plainly."""
    texts = ["", " ", "one", " one  two\tthree four five six seven eight nine ten\n\n\nend \n", "a a a a a a\nb\n\n" * 3]
    spaces = r"[ \t-\r]"
    words = sorted({w for t in texts for p in t.split("\n") for w in re.findall(rf"[^ \t-\r]+{spaces}*|{spaces}+", p)})
    hashes = spark.createDataFrame([(w,) for w in words], "word string").select("word", F.xxhash64("word").alias("h")).collect()
    closing = {r.word for r in hashes if r.h % 4 == 0}

    def sha(value):
        return hashlib.sha256(value.encode()).hexdigest()

    def leaves(paragraph):
        found, held = [], ""
        for word in re.findall(rf"[^ \t-\r]+{spaces}*|{spaces}+", paragraph):
            held += word
            if word in closing:
                found, held = [*found, sha(held)], ""
        return [*found, sha(held)] if held else found

    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in fingerprint_documents(docs).collect():
        trees = [[leaves(p) for p in s.split("\n")] for s in row.text.split("\n\n")]
        digests = [[sha("".join(p)) for p in s] for s in trees]
        assert [s.paragraphs for s in row.tree.sections] == digests
        assert row.tree.root == sha("".join(sha("".join(s)) for s in digests))
        assert len(row.tree.passages) == len({leaf for s in trees for p in s for leaf in p})


def test_every_change_changes_the_root(spark):
    texts = ["", "a", "a ", " a", "a\n", "\na", "a\n\n", "a\n\n\n", "a\n\na", "a\na", "a\n \na", "A", "é", "e\u0301"]
    docs = spark.createDataFrame([(t,) for t in texts + texts], "text string")
    assert fingerprint_documents(docs).select("tree.root").distinct().count() == len(texts)


def test_null_blank_and_long_texts(spark):
    assert compared(spark, None, "") == (True, 1.0, [])
    assert compared(spark, " ", "")[1] == 0.0
    assert compared(spark, "a b c d " * 20_000 + "x", "a b c d " * 20_000 + "y")[0] is False
    docs = spark.createDataFrame([("a",)], "text string").limit(0)
    assert fingerprint_documents(docs).count() == 0
