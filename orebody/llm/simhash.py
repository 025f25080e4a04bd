"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint holds, for each of 64 bits, whether more than half of its word shingles'
hashes have that bit set. Two texts are linked when their fingerprints differ in at most two
bits, and groups are the connected components of those links.

Finding the links without comparing all pairs:

1. Equal fingerprints collapse to one row, so thousands of exact copies cost one.
2. Each fingerprint is cut into two-bit segments and mapped to the vector of their bit counts.
   The Manhattan distance of two vectors never exceeds the fingerprints' bit distance, so
   linked fingerprints lie within two steps on that grid. Two points within two steps share a
   cell that is at most one step from each; a range join on those cells finds every
   fingerprint that has a neighbour in range. Most fingerprints have none and stop here: two
   random ones are in range with a probability of about 5e-11.
3. What is left is verified exactly. Fingerprints differ in at most two bits exactly when
   flipping at most one bit of each can give the same value. All fingerprints around such a
   value are therefore linked to each other, and linking each to the smallest of them keeps
   the components while the number of links stays proportional to the fingerprints, however
   large a group of near copies is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orebody.llm.components import connected_components
from orebody.llm.text import drop_names, free_name, utf8
from orebody.operators.joins import join_counted
from orebody.session import stage

BITS = 64
HASH_SEED = 42
# Hashes unpacked to bits at a time, which bounds memory on very long texts.
_BLOCK = 1 << 16


def simhash_of(text: bytes | None, shingle_words: int = 3) -> int:
    """Fingerprint of one text as an unsigned number (0 for no words).

    A-Z are lower-cased; shingles repeat as often as they occur; a text of fewer words than a
    shingle is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    n = len(words) - shingle_words + 1
    if n <= 1:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, _BLOCK):
        end = min(n, at + _BLOCK)
        hashes = np.fromiter(
            (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:end], stops[at:end])),
            np.uint64, end - at,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column as a signed 64-bit number."""

    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((simhash_of(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    # Marked non-deterministic so that no optimizer rule evaluates it twice for a row.
    return fingerprint.asNondeterministic()(utf8(text))


def _signed(value: int) -> int:
    """An unsigned 64-bit number as the signed one with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def hex16(value: str | Column) -> Column:
    """A signed 64-bit number as 16 lower-case hex digits of its unsigned value."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def grid_cells(fingerprint: Column) -> Column:
    """Grid cells within one step of a fingerprint's vector of segment bit counts.

    The vector is one number with the count (0 to 2) of each two-bit segment in two bits. A step
    changes one count by one; steps that would leave the grid are dropped.
    """
    low = F.lit(0x5555555555555555).cast("long")
    next_bit = F.shiftrightunsigned(fingerprint, 1)
    both, one = fingerprint.bitwiseAND(next_bit).bitwiseAND(low), fingerprint.bitwiseXOR(next_bit).bitwiseAND(low)
    centre = F.shiftleft(both, 1).bitwiseOR(one)
    steps = [0] + [_signed(change << i) for i in range(0, BITS, 2) for change in (1, 3)]
    cells = F.transform(F.array(*[F.lit(s).cast("long") for s in steps]), lambda step: centre.bitwiseXOR(step))
    return F.filter(cells, lambda c: c.bitwiseAND(F.shiftrightunsigned(c, 1)).bitwiseAND(low) == 0)


def bit_neighbours(fingerprint: Column) -> Column:
    """The fingerprint itself and its 64 values with one bit flipped."""
    masks = [0] + [_signed(1 << i) for i in range(BITS)]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: fingerprint.bitwiseXOR(m))


def fingerprint_links(prints: DataFrame, column: str = "print") -> DataFrame:
    """``a``, ``b``: links that connect all fingerprints at most two bits apart.

    Every returned pair is at most two bits apart, and any two fingerprints at most two bits
    apart are connected through them. Repeated and null fingerprints add nothing.
    """
    # Dealt anew to as many tasks as a shuffle has: each of these small rows gives some fifty cells.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = prints.select(F.col(f"`{column}`").alias("print")).where("print is not null").distinct().repartition(tasks)
    cells = points.select("print", F.explode(grid_cells(F.col("print"))).alias("cell"))
    crowded = cells.groupBy("cell").count().where("count > 1").select("cell")
    near = stage(cells.join(crowded, "cell", "left_semi").select("print").distinct(), reliable=True)
    around = near.select("print", F.explode(bit_neighbours(F.col("print"))).alias("value"))
    lowest = around.groupBy("value").agg(F.min("print").alias("low"))
    return (
        around.join(lowest, "value").where("print != low")
        .select(F.col("print").alias("a"), F.col("low").alias("b")).distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row per input row: id, ``fingerprint``, ``component_id``, ``group_fingerprint``.

    ``component_id`` is the smallest id among all rows whose fingerprints are connected by links
    of at most two differing bits, the row's own included; ``group_fingerprint`` names the group
    by one of its fingerprints. Null and blank texts have fingerprint zero and are linked like
    others. Rows with a null id join groups too; a group of nothing but null ids has a null
    ``component_id``. Repeated rows all stay. Other columns of ``docs`` are not read. An empty
    table gives an empty result.
    """
    rows = stage(
        docs.select(F.col(f"`{id_column}`").alias("id"), simhash(text_column, shingle_words).alias("print")),
        reliable=True,
    )
    firsts = rows.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    parts = connected_components(fingerprint_links(firsts), "a", "b").withColumnRenamed("node", "print")
    lowest = parts.join(firsts, "print").groupBy("root").agg(F.min("first").alias("lowest"))
    joined = parts.join(lowest, "root").select("print", "root", "lowest")
    groups = firsts.join(joined, "print", "left").select(
        "print", F.coalesce("lowest", "first").alias("component_id"), F.coalesce("root", "print").alias("root"), "copies"
    )
    return join_counted(rows, stage(groups, reliable=True), "print", "copies").select(
        F.col("id").alias(id_column), hex16("print").alias("fingerprint"), "component_id",
        hex16("root").alias("group_fingerprint"),
    )


def keep_one_per_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: a row with the group's smallest id.

    Columns are those of ``docs``. Of several rows with that id, one with the smallest
    fingerprint stays; a group whose ids are all null keeps one row.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words)
    row_id, row_print, found = (free_name(docs, n) for n in ("kept_id", "kept_print", "kept_found"))
    first = F.struct(F.col(f"`{id_column}`").isNull(), F.col(f"`{id_column}`").alias("id"), F.col("fingerprint").alias("print"))
    rows = groups.groupBy("group_fingerprint", id_column, "fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    keepers = stage(
        rows.groupBy("group_fingerprint").agg(F.min(first).alias("first"), F.max("copies").alias("copies"))
        .select(F.col("first.id").alias(row_id), F.col("first.print").alias(found), "copies"),
        reliable=True,
    )
    repeated = not keepers.where("copies > 1 or " + row_id + " is null").isEmpty()
    marked = docs.withColumn(row_print, hex16(simhash(text_column, shingle_words)))
    kept = marked.join(
        keepers.select(row_id, found),
        F.col(f"`{id_column}`").eqNullSafe(F.col(row_id)) & (F.col(row_print) == F.col(found)),
        "left_semi",
    )
    if repeated:
        kept = kept.dropDuplicates([id_column, row_print])
    return drop_names(kept, [row_print])
