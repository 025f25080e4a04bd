"""Packing documents into batches of one padded length each.

Every document becomes one sequence, or several consecutive ones if it is longer than the
longest sequence allowed. Sequences are padded to the boundary of their length bucket. The
boundaries that need the least padding over the whole table come from the global histogram of
lengths by dynamic programming. Within a bucket, batches are filled up to a token budget.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orebody.llm.text import WORD_PATTERN, drop_names, free_name, word_count
from orebody.operators.joins import sized_broadcast
from orebody.session import stage

RESULTS = ["piece", "start", "length", "bucket", "batch", "slot"]
# Sequences per numbering group, at most: a bucket of any size is numbered in parts.
GROUP_ROWS = 100_000


def optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` boundaries, ascending, that minimise total padding.

    ``histogram`` maps a length of 1 or more to its number of sequences. Every length is padded
    to the next boundary, so the longest length is always one. Takes time proportional to
    buckets times the square of the number of different lengths, in vectorised rows.
    """
    lengths = np.array(sorted(k for k, n in histogram.items() if n > 0), np.float64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(k)] for k in lengths], np.float64)
    upto = np.concatenate(([0.0], np.cumsum(counts)))
    m = len(lengths)
    # cost[j]: fewest padded tokens for the first j lengths with the buckets used so far.
    cost = np.concatenate(([0.0], np.full(m, np.inf)))
    cuts = []
    for _ in range(min(buckets, m)):
        best, cut = cost.copy(), np.arange(m + 1)
        for j in range(1, m + 1):
            tokens = cost[:j] + lengths[j - 1] * (upto[j] - upto[:j])
            i = int(np.argmin(tokens))
            if tokens[i] < best[j]:
                best[j], cut[j] = tokens[i], i
        cuts.append(cut)
        cost = best
    found, j = [], m
    for cut in reversed(cuts):
        if cut[j] != j:
            found.append(int(lengths[j - 1]))
            j = int(cut[j])
    return found[::-1]


def split_lengths(docs: DataFrame, length: Column, max_length: int) -> DataFrame:
    """``docs`` with a row per sequence: ``piece``, ``start`` and ``length`` in tokens."""
    pieces = F.greatest(F.ceil(length / F.lit(max_length)), F.lit(1)).cast("long")
    total = free_name(docs, "total")
    return (
        drop_names(docs, ["piece", "start", "length"]).withColumn(total, length)
        .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
        .withColumn("start", F.col("piece") * max_length)
        .withColumn("length", F.least(F.col(total) - F.col("start"), F.lit(max_length).cast("long")))
        .drop(total)
    )


def cut_text(text: str | None, max_length: int) -> list[str]:
    """Consecutive pieces of at most ``max_length`` words that together are the text, white space included."""
    starts = [m.start() for m in islice(re.finditer(WORD_PATTERN, text or ""), max_length, None, max_length)]
    edges = [0, *starts, None]
    return [(text or "")[a:b] for a, b in zip(edges, edges[1:])]


def _with_texts(source: DataFrame, max_length: int) -> DataFrame:
    """A row per sequence with its ``text``, from rows with whole texts."""

    @pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: cut_text(text, max_length))

    # Marked non-deterministic so that no optimizer rule evaluates it twice for a row.
    parts = source.withColumn("parts", cut.asNondeterministic()("text")).select("id", "words", F.posexplode("parts").alias("piece", "text"))
    start = F.col("piece").cast("long") * max_length
    return parts.withColumns({
        "piece": F.col("piece").cast("long"), "start": start, "length": F.least(F.col("words") - start, F.lit(max_length).cast("long")),
    })


def pack_by_length(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    max_length: int = 2048,
    buckets: int = 8,
    batch_tokens: int = 65_536,
    seed: int = 0,
    keep_text: bool = False,
) -> DataFrame:
    """One row per sequence: id, ``piece``, ``start``, ``length``, ``bucket``, ``batch``, ``slot``.

    With ``keep_text`` there are two more: ``text``, the sequence itself (the pieces of a text joined in
    order are that text), and ``copy``, which numbers repeated rows from 0.

    Lengths are words. A text longer than ``max_length`` gives consecutive pieces that cover it
    whole. ``bucket`` is the padded length, ``batch`` numbers the bucket's batches from 0 and
    ``slot`` the sequences in a batch, which holds as many padded sequences as fit
    ``batch_tokens`` (at least one). All batches of a bucket but its last are full. Null and
    blank texts give one sequence of length 0 in the smallest bucket. Repeated rows and null ids
    are packed like others. An empty table gives an empty result.

    The driver sees one count per length (at most ``max_length`` + 1 numbers) and one count per
    numbering group.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), word_count(text_column).alias("words"))
    order = F.xxhash64(F.lit(seed), "id", "piece", "words")
    rows = stage(split_lengths(source, F.col("words"), max_length).withColumn("order", order).drop("words"), reliable=True)
    counted = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    histogram = {k: n for k, n in counted.items() if k > 0}
    bounds = optimal_boundaries(histogram, buckets) or [1]
    total = sum(counted.values())
    bucket = F.lit(bounds[-1])
    for bound in reversed(bounds[:-1]):
        bucket = F.when(F.col("length") <= bound, F.lit(bound)).otherwise(bucket)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(4 * tasks, total // GROUP_ROWS)
    # Sequences are numbered within hash ranges of their bucket; adding the sizes of the ranges
    # before gives their number in the bucket without sorting a whole bucket in one task.
    # Ranges follow the hash, so the order is that of the hash whatever the number of ranges.
    spread = F.least(F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * groups), F.lit(groups - 1))
    # Dealing by hash range alone gives every task equal parts of each bucket.
    sequences, texts = rows, []
    if keep_text:
        whole = docs.select(F.col(f"`{id_column}`").alias("id"), word_count(text_column).alias("words"), F.col(f"`{text_column}`").alias("text"))
        sequences, texts = _with_texts(whole, max_length).withColumn("order", order), ["text"]
    placed = sequences.withColumns({"bucket": bucket.cast("long"), "group": spread}).repartition(tasks, "group")
    ahead = Window.partitionBy("bucket").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.withColumns({"bucket": bucket.cast("long"), "group": spread}).groupBy("bucket", "group").count().select(
        "bucket", "group", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("bucket", "group").orderBy("order", "id", "piece", "length", *texts)
    if keep_text:
        # Equal rows share a rank.
        placed = placed.withColumn("copy", F.row_number().over(within) - F.rank().over(within))
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket")), F.lit(1))
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(sized_broadcast(offsets), ["bucket", "group"]).withColumn("number", F.col("before") + F.col("place"))
        .select(
            F.col("id").alias(id_column), "piece", "start", "length", "bucket",
            F.floor(F.col("number") / fits).alias("batch"), (F.col("number") % fits).alias("slot"),
            *(["copy", "text"] if keep_text else []),
        )
    )
