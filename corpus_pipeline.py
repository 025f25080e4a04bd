"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists its steps. Each takes (spark, docs, folder) and returns a frame; its result is written
as Parquet and read again as the next step's documents. ``run`` applies them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orebody.llm import length_packing, queries, quality_model, quality_rules, simhash, source_mixing
from orebody.session import remove_folder, shared_work_dir
from orebody.sources.tables import read_raw


# Holds a document's own columns while an operator adds its results beside them.
DOCUMENT = "document"


def _beside(docs: DataFrame, *needed: str) -> DataFrame:
    """Whole documents in one column, so that no result can replace a column of the same name."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(DOCUMENT), *needed)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    It learns from the labelled documents under ``base``, whichever documents are judged. If these do
    not hold both good and bad ones, nothing tells documents apart and all are kept.
    """
    model = queries.quality_classifier(spark, base)
    if not model.linear.any():
        return docs
    rows = _beside(docs, "text", *queries.QUALITY_METADATA)
    scored = quality_model.score_quality(rows, model, metadata=queries.QUALITY_METADATA)
    return scored.where("predicted = 1").select(f"{DOCUMENT}.*")


def keep_by_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    ledger = quality_rules.rule_ledger(_beside(docs, "text"))
    return quality_rules.apply_policy(ledger, quality_rules.POLICIES["v1"]).where("kept").select(f"{DOCUMENT}.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mixture by source weights; documents taken more than once are repeated."""
    rows = _beside(docs, "doc_id", "source", "text")
    planned = source_mixing.plan_mixture(rows, queries.weighted_sources(docs), ratio=1.5, max_epochs=2.0)
    return source_mixing.draw_mixture(planned).select(f"{DOCUMENT}.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sequences of the documents with their texts, packed into batches by length."""
    return length_packing.pack_by_length(docs, keep_text=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``.

    Results lie in the shared work folder; each stage's is removed once the next one is written.
    """
    docs = read_raw(spark, base, "documents")
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            remove_folder(spark, f"{folder}/{i - 1}")
    return docs
