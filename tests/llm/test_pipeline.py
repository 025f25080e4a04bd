"""Every pipeline stage on odd documents: nulls, repeats, clashing columns, no rows."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, size string, found string, copies string"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Made-up documents: plain prose, shouted junk, near copies and rows of nulls."""
    folder, chance, rows = str(tmp_path_factory.mktemp("corpus")), random.Random(9), []
    for i in range(120):
        words = [f"w{chance.randrange(900)}" for _ in range(90)]
        text = " ".join(words if i % 4 else [w.upper() + "!!" for w in words])
        rows.append((i, text, "en", f"s{i % 3}", len(text), *["own"] * 5))
    rows += [(200 + i, rows[1][1], None, None, None, *["own"] * 5) for i in range(5)]
    rows += [rows[2], rows[2], (None,) * 10, (None,) * 10, (300, "", "", "", 0, *["own"] * 5)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 > 0)) for i in range(120)] + [(None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_their_decisions_hold(spark, base, tmp_path):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, base).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = [r.doc_id for r in docs.collect()]
        if name != "packing":
            assert docs.columns == columns and {r.score for r in docs.select("score").collect()} == {"own"}
    good = {i for i in range(120) if i % 4}
    assert good <= set(left["quality rules"]) <= good | {200, 201, 202, 203, 204}
    assert sorted(left["near-duplicate removal"]) == sorted(good)
    assert set(left["source mixing"]) == set(left["packing"]) <= good


def test_documents_without_labels_are_judged_by_the_labelled_ones(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").where("doc_id < 120")
    fresh = docs.withColumn("doc_id", docs["doc_id"] + 1000)
    kept = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, fresh, base).collect()}
    assert kept == {1000 + i for i in range(120) if i % 4}


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)]])
def test_all_documents_stay_without_labels_to_learn_from(spark, base, tmp_path, labels):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == docs.count()


def test_stages_take_an_empty_table(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0
