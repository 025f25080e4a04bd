"""Mixing sources to target weights.

A mixture of a given size is shared among sources by weight, but no source is repeated more
than a maximum number of epochs. Sources whose share exceeds that cap are clamped to it and
their excess is shared among the others by weight, again and again until every share fits.

Each source's documents are then taken whole: every document as many whole times as its source's
target holds, and some once more for the rest. Those are the documents with the smallest seeded
hashes, up to the hash at which their words come closest to the rest of the target. A long document
there can leave a gap; short ones are then added, or taken out again, in the same order to close it.
The choice needs a few numbers per source, so texts are never shuffled to make it, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orebody.llm.text import drop_names, free_name, word_count
from orebody.operators.joins import sized_broadcast
from orebody.session import stage

# Hash ranges per source in which the threshold is first located.
HASH_BINS = 4096
RESULTS = ["size", "source_size", "target", "repeats"]


def water_fill(sources: DataFrame, total: float | Column, size: str, weight: str, max_epochs: float) -> DataFrame:
    """``sources`` (one row each) with ``target``: their capped share of the mixture.

    ``total`` is the mixture's size. Each round clamps the sources whose share by weight exceeds
    ``max_epochs`` times their ``size`` and shares what is left among the others; it ends when no
    further source is clamped. Only two sums per round reach the driver. If even all caps
    together are smaller than ``total``, every source gets its cap. Sources with a null,
    zero or negative weight get nothing.
    """
    cap = F.col(f"`{size}`") * F.lit(float(max_epochs))
    share = F.greatest(F.coalesce(F.col(f"`{weight}`").cast("double"), F.lit(0.0)), F.lit(0.0))
    level = 0.0
    while True:
        # A source is full when the level reached so far lifts it to its cap or beyond.
        full = (share > 0) & (share * F.lit(level) >= cap)
        sums = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)).alias("clamped"),
            F.sum(F.when(full, 0.0).otherwise(share)).alias("open"),
        ).first()
        if not sums["open"]:
            return sources.withColumn("target", F.when(share > 0, cap).otherwise(F.lit(0.0)))
        raised = (float(total) - sums["clamped"]) / sums["open"]
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(share * F.lit(level), cap))
        level = raised


def _draw(keys: DataFrame, wanted: DataFrame) -> DataFrame:
    """``place``, ``limit``, ``taken``: the hash up to which rows come closest to the words in ``wanted``.

    Hash ranges are summed first; only the range in which a source's words reach ``rest`` is then
    summed row by row. A source with fewer words is taken whole.
    """
    running = Window.partitionBy("place").orderBy("bin")
    bins = (
        keys.groupBy("place", "bin").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(running) - F.col("words"))
        .join(wanted.select("place", "rest"), "place").where("rest > 0 and before < rest")
        .groupBy("place").agg(F.max(F.struct("bin", "before", "rest")).alias("b")).select("place", "b.*")
    )
    # Equal hashes (repeated rows) are taken or left together.
    rows = keys.join(bins, ["place", "bin"]).groupBy("place", "hash", "before", "rest").agg(F.sum("size").alias("size"))
    order = Window.partitionBy("place").orderBy("hash")
    reached = rows.withColumn("upto", F.col("before") + F.sum("size").over(order))
    last = reached.where("upto - size < rest").groupBy("place").agg(F.max(F.struct("hash", "upto", "size", "rest")).alias("l")).select("place", "l.*")
    # The document that passes the mark is taken only if that comes closer to it.
    closer = F.col("upto") - F.col("rest") <= F.col("rest") - (F.col("upto") - F.col("size"))
    return last.select(
        "place", F.when(closer, F.col("hash")).otherwise(F.col("hash") - 1).alias("limit"),
        F.when(closer, F.col("upto")).otherwise(F.col("upto") - F.col("size")).alias("taken"),
    )


def _thresholds(keys: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``whole`` repetitions and what decides which rows are taken once more.

    Rows up to the hash ``limit`` are. Their words miss the target by ``gap``, so that rows of at
    most a quarter of it change sides up to the hash ``swap``.
    """
    planned = sources.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-12))).otherwise(F.lit(0))
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    first = _draw(keys, planned).join(planned.select("place", "rest"), "place").select(
        "place", "limit", (F.col("taken") - F.col("rest")).alias("gap")
    )
    first = sized_broadcast(first)
    short = keys.join(first, "place").where(_changes_sides("size", "hash"))
    second = _draw(short, first.select("place", F.abs("gap").alias("rest"))).select("place", F.col("limit").alias("swap"))
    return planned.join(first, "place", "left").join(second, "place", "left").drop("rest")


def _changes_sides(size: str, hashed: str, limit: str = "limit", gap: str = "gap") -> Column:
    """Whether a row is short enough to close the gap and lies on the side that has to change."""
    fits = (F.col(size) > 0) & (4 * F.col(size) <= F.abs(gap))
    return fits & ((F.col(hashed) <= F.col(limit)) == (F.col(gap) > 0))


def _place(source: str) -> Column:
    """A join key that tells a null source from every text."""
    name = F.col(f"`{source}`").cast("string")
    return F.coalesce(F.concat(F.lit("="), name), F.lit(""))


def source_sizes(docs: DataFrame, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Words per source: ``source`` and ``source_size``, a row per source (null is one too)."""
    return docs.groupBy(F.col(f"`{source_column}`").alias("source")).agg(
        F.sum(word_count(text_column)).alias("source_size")
    )


def plan_mixture(
    docs: DataFrame,
    weighted: DataFrame,
    ratio: float,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``.

    ``weighted`` is ``source_sizes(docs)`` with a column ``weight``; the mixture holds ``ratio``
    times the words of all documents. ``size`` is the row's number of words (0 for a null text),
    ``target`` the words wanted from its source and ``repeats`` how often the mixture takes the
    row. The words taken from a source differ from its target by at most half of one document
    (or of one set of repeated rows: rows equal in id and text are taken alike), and by far less where
    it has short documents. Sources missing from ``weighted`` are not taken. Result columns replace columns of the same name.
    """
    kept = drop_names(docs, [c for c in RESULTS if c not in (id_column, source_column, text_column)])
    names = {n: free_name(kept, n) for n in ("place", "hash", "limit", "whole", "gap", "swap")}
    keyed = kept.withColumns({
        "size": word_count(text_column),
        names["place"]: _place(source_column),
        names["hash"]: F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), F.col(f"`{text_column}`")),
    })
    sources = stage(weighted.select(_place("source").alias("place"), "source_size", "weight"), reliable=True)
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    shares = water_fill(sources, ratio * words, "source_size", "weight", max_epochs)
    keys = stage(
        keyed.select(
            F.col(names["place"]).alias("place"), F.col(names["hash"]).alias("hash"), "size",
            F.shiftright(F.col(names["hash"]), 64 - HASH_BINS.bit_length() + 1).alias("bin"),
        ),
        reliable=True,
    )
    plan = _thresholds(keys, shares).select(
        "source_size", "target", *[F.col(n).alias(names[n]) for n in ("place", "whole", "limit", "gap", "swap")]
    )
    hashed = F.col(names["hash"])
    swapped = _changes_sides("size", names["hash"], names["limit"], names["gap"]) & (hashed <= F.col(names["swap"]))
    once_more = F.coalesce(((hashed <= F.col(names["limit"])) != F.coalesce(swapped, F.lit(False))).cast("long"), F.lit(0))
    out = keyed.join(sized_broadcast(plan), names["place"], "left").withColumn(
        "repeats", F.coalesce(F.col(names["whole"]), F.lit(0)) + once_more
    )
    return out.select(*[F.col(f"`{c}`") for c in kept.columns], *RESULTS)


def draw_mixture(planned: DataFrame) -> DataFrame:
    """The mixture itself: every planned row as often as ``repeats`` says, planning columns gone."""
    copy = free_name(planned, "copy")
    rows = planned.where("repeats > 0").withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
    return drop_names(rows, [copy, *RESULTS])
