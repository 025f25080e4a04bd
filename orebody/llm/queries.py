"""Datasets of the text operators over the document tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orebody.llm import (
    class_lm, length_packing, quality_model, quality_rules, ranked_search, repeated_passages, shard_table, simhash,
    source_mixing, url_rules, whitening,
)
from orebody.llm.text import fold
from orebody.sources.tables import read_raw

# Host, path and verdict of the URL rules. A rule covers subdomains and all that starts with its path.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = [f"shard-{i:03d}" for i in range(64)]
# Weights of the sources in their order, starting over after the last.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
QUALITY_METADATA = ("n_chars",)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_raw(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_raw(spark, base, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).drop("url")


def quality_classifier(spark: SparkSession, base: str, docs: DataFrame | None = None) -> quality_model.FactorisationMachine:
    """The machine fitted on the labels outside the held-out fold."""
    docs = read_raw(spark, base, "documents") if docs is None else docs
    labels = read_raw(spark, base, "labels").where(fold("doc_id", 4) != 2)
    return quality_model.fit_quality_model(docs, labels, metadata=QUALITY_METADATA)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and prediction of every document, and whether its label was held out."""
    docs = read_raw(spark, base, "documents")
    scored = quality_model.score_quality(docs, quality_classifier(spark, base, docs), metadata=QUALITY_METADATA)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under single-word counts and under the class model.

    The model learns from six folds of seven; the seventh is held out.
    """
    docs = read_raw(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    model = class_lm.fit_class_model(docs.where(~held_out))
    scored = class_lm.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Length bucket, batch and slot of every document's sequences."""
    return length_packing.pack_by_length(read_raw(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its shard."""
    return shard_table.place_on_shards(read_raw(spark, base, "documents"), SHARDS)


def weighted_sources(docs: DataFrame) -> DataFrame:
    """Words and weight of every source; sources are ordered by name, null last."""
    sizes = source_mixing.source_sizes(docs)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    return sizes.withColumn("weight", F.get(weights, place % len(SOURCE_WEIGHTS)))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mixture of one and a half times the corpus takes from every document."""
    docs = read_raw(spark, base, "documents").select("doc_id", "source", "text")
    planned = source_mixing.plan_mixture(docs, weighted_sources(docs), ratio=1.5, max_epochs=2.0)
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def quality_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current policy for every document."""
    docs = read_raw(spark, base, "documents").select("doc_id", "text")
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(docs), quality_rules.POLICIES["v1"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejects(quality_rules.BASE_POLICY).alias("base_failed"), "kept", "failures", "policy",
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Whitened value of every embedding for each of the 32 leading components.

    Entries are taken as whole numbers of 64ths. ``deviation`` is the exact squared distance from the
    mean times the squared number of vectors (null beyond 64 bits).
    """
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = read_raw(spark, base, "embeddings").where(whitening.is_usable("embedding")).select("vec_id", whole.alias("whole"))
    model = whitening.fit_whitening(rows, "whole", components=32)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], result)
    n = F.lit(model.rows).cast("long")
    away = F.zip_with("whole", F.lit(model.sums), lambda x, s: n * x - s)
    explained = F.lit([float(v) for v in model.variances / model.total_variance])
    return (
        whitening.whiten(rows, model, "whole").where("whitened is not null")
        .withColumn("deviation", F.aggregate(away, F.lit(0).cast("long"), lambda t, d: F.try_add(t, F.try_multiply(d, d))))
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
            F.get(explained, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        )
    )


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_raw(spark, base, "documents").select("doc_id", "text")
    return ranked_search.rank_documents(docs, read_raw(spark, base, "benchmark"))


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one has."""
    docs = read_raw(spark, base, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeats(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
