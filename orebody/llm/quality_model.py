"""A quality classifier: a factorisation machine over words, structure and metadata.

A document is a sparse vector: one entry per hashed word, one per structure statistic of its text
and one per metadata column. The machine adds to a linear score the interaction of every pair of
entries, given by the product of short vectors, one per entry. The sum over all pairs equals half the
difference of the square of the sum and the sum of the squares, so scoring takes time linear in
the number of entries.

The model is fitted on a bounded sample of labelled rows; scoring covers every whole text.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orebody.llm.text import drop_names, free_name, utf8

WORD_SLOTS = 4096
STATISTICS = 10
FACTORS = 8
METADATA_SLOTS = 256


def structure(data: bytes, words: list[bytes]) -> list[float]:
    """Statistics of a text's structure, each between 0 and about 1."""
    n, size = max(1, len(words)), max(1, len(data))
    lines = [line for line in data.split(b"\n") if line.strip()]
    text = data.decode("utf-8", "replace")
    return [
        min(1.0, np.log1p(len(words)) / 10),
        min(1.0, size / n / 20),
        sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))) / n,
        data.count(b"!") / n,
        sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / size,
        sum(map(text.count, "0123456789")) / size * 4,
        sum(map(text.count, ".,;:?")) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        1 - len(set(words)) / n,
        min(1.0, len(lines) / n * 5),
    ]


def entries(data: bytes | None, metadata: str = "", slots: int = WORD_SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a document's entries: hashed words and metadata, then statistics.

    Word entries have unit length together, so long and short texts weigh alike. ``metadata`` holds
    ``name=value`` items separated by line feeds, hashed to a range of their own.
    """
    data = data or b""
    different = set(data.lower().split())
    found = np.unique(np.fromiter((zlib.crc32(w) % slots for w in different), np.int64, len(different)))
    value = np.full(len(found), 1 / np.sqrt(max(1, len(found))))
    stats = slots + np.arange(STATISTICS)
    more = np.array([slots + STATISTICS + zlib.crc32(m.encode()) % METADATA_SLOTS for m in metadata.split("\n") if m], np.int64)
    return (
        np.concatenate((found, stats, more)),
        np.concatenate((value, structure(data, data.split()), np.full(len(more), 0.3))),
    )


@dataclass
class FactorisationMachine:
    """Weights of a fitted machine: constant, one weight and one short vector per entry."""

    constant: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1 for one document."""
        spread = values[:, None] * self.factors[places]
        pairs = 0.5 * (spread.sum(0) ** 2 - (spread**2).sum(0)).sum()
        z = self.constant + self.linear[places] @ values + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_machine(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, epochs: int = 12, seed: int = 0
) -> FactorisationMachine:
    """Fit by stochastic gradients with per-weight step sizes on the logistic loss.

    Both labels weigh the same however many rows have them. With one label only, or no rows, the
    machine gives every document the same score: that label's, or one half.
    """
    random = np.random.default_rng(seed)
    share = labels.mean() if len(labels) else 0.5
    linear, factors = np.zeros(size), random.normal(0, 0.05, (size, FACTORS))
    if len(labels) == 0 or share in (0.0, 1.0):
        return FactorisationMachine(30.0 * (2 * share - 1), linear, np.zeros((size, FACTORS)))
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    constant, seen = 0.0, [1e-6, np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)]
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 128):
            batch = order[at : at + 128]
            x = np.zeros((len(batch), size))
            for i, r in enumerate(batch):
                np.add.at(x[i], rows[r][0], rows[r][1])
            sums, squares = x @ factors, (x**2) @ (factors**2)
            z = constant + x @ linear + 0.5 * (sums**2 - squares).sum(1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) * weight[batch] / len(batch)
            slopes = [
                error.sum(),
                x.T @ error + 1e-5 * linear,
                x.T @ (error[:, None] * sums) - ((x**2).T @ error)[:, None] * factors + 1e-5 * factors,
            ]
            for total, slope in enumerate(slopes):
                seen[total] = seen[total] + slope**2
            constant -= 0.2 * slopes[0] / np.sqrt(seen[0])
            linear -= 0.2 * slopes[1] / np.sqrt(seen[1])
            factors -= 0.05 * slopes[2] / np.sqrt(seen[2])
    return FactorisationMachine(constant, linear, factors)


def _metadata(df: DataFrame, columns: tuple[str, ...]) -> Column:
    """Metadata columns as ``name=value`` lines; numbers by their order of magnitude."""
    kinds, items = dict(df.dtypes), []
    for c in columns:
        column = F.col(f"`{c}`")
        if kinds[c].split("(")[0] in ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal"):
            column = F.floor(F.log2(F.greatest(column.cast("double"), F.lit(0.0)) + 1))
        items.append(F.concat(F.lit(f"{c}="), F.coalesce(F.replace(column.cast("string"), F.lit("\n"), F.lit(" ")), F.lit(""))))
    return F.concat_ws("\n", *items) if items else F.lit("")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata: tuple[str, ...] = (),
    sample_rows: int = 12_000,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a seeded hash of their ids.

    ``labels`` has ids and labels of 0 or 1; null ids and labels are ignored, and repeated ids count
    by their majority. Only the sample's entries reach the driver: at most ``WORD_SLOTS`` numbers a
    document, whatever its length.
    """
    key = F.col(f"`{id_column}`")
    marked = (
        labels.select(key.alias("labelled"), F.col(f"`{label_column}`").alias("label")).dropna()
        .groupBy("labelled").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "labelled"), "labelled").limit(sample_rows)
    )

    @pandas_udf("places array<int>, entry_values array<float>")
    def vectors(texts: pd.Series, more: pd.Series) -> pd.DataFrame:
        found = [entries(t, m) for t, m in zip(texts, more)]
        return pd.DataFrame({"places": [a.astype(np.int32) for a, _ in found], "entry_values": [b.astype(np.float32) for _, b in found]})

    texts = docs.select(key.alias("id"), utf8(text_column).alias("data"), _metadata(docs, metadata).alias("more"))
    sample = (
        texts.join(F.broadcast(marked), F.col("id") == F.col("labelled")).limit(sample_rows)
        .select("id", "label", vectors("data", "more").alias("v")).select("id", "label", "v.*").toArrow().to_pandas()
        .sort_values("id", kind="stable")
    )
    rows = [(np.asarray(a, np.int64), np.asarray(b, np.float64)) for a, b in zip(sample["places"], sample["entry_values"])]
    return fit_machine(rows, sample["label"].to_numpy(np.float64), WORD_SLOTS + STATISTICS + METADATA_SLOTS, seed=seed)


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    text_column: str = "text",
    metadata: tuple[str, ...] = (),
    threshold: float = 0.7,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if the score reaches ``threshold``).

    A null text is scored like an empty one. Columns of ``docs`` named like a result column are
    replaced; every row stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.constant, model.linear, model.factors))

    @pandas_udf("double")
    def scored(texts: pd.Series, more: pd.Series) -> pd.Series:
        machine = FactorisationMachine(*shared.value)
        return pd.Series([machine.score(*entries(t, m)) for t, m in zip(texts, more)], dtype="float64")

    # Marked non-deterministic so that a filter on the score does not compute it twice.
    score = scored.asNondeterministic()(utf8(text_column), _metadata(docs, metadata))
    own = free_name(docs, "new_score")
    out = drop_names(docs.withColumn(own, score), ["score", "predicted"])
    return out.withColumnRenamed(own, "score").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
