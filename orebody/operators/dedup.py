"""One row per key, de-duplication and distinct counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.operators._names import select_names

_RANK = "__rank"


def _q(name: str):
    return F.col(f"`{name}`")


def _first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    # row_number() == 1 lets Catalyst insert a partial WindowGroupLimit before the shuffle, so
    # every task forwards at most one row per key: a hot key costs no more than a cold one.
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(*[_q(c).asc_nulls_first() for c in order_by])
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], cols: Iterable[str] | None = None
) -> DataFrame:
    """The first whole row per non-null key, by ``order_by`` ascending, nulls first.

    Rows with a null key are dropped. ``cols`` limits the output to ``key`` plus those columns
    (projected before the shuffle); ties left by ``order_by`` are broken on ``cols`` in order.
    """
    order = list(order_by)
    if cols is None:
        picked = [c for c in df.columns if c != key]
    else:
        picked = list(cols)
        order = order + [c for c in picked if c not in order]
    needed = [key] + [c for c in dict.fromkeys(picked + order) if c != key]
    narrow = select_names(df, needed).where(_q(key).isNotNull())
    return select_names(_first_by(narrow, [key], order), [key] + picked)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct key tuple (null is a key value): the first by ``order_by``."""
    return select_names(_first_by(df, list(keys), list(order_by)), df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates (nulls equal nulls; arrays compared element-wise)."""
    return df.distinct()


def count_distinct_rows(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """One row, ``distinct_rows``: the number of distinct rows over all but ``ignore``.

    Rows holding nulls count (``count(DISTINCT ...)`` would skip them).
    """
    rest = df.drop(*list(ignore))
    return rest.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def approx_count_distinct_rows(
    df: DataFrame, ignore: Iterable[str] = (), rsd: float = 0.01, name: str = "distinct_rows_approx"
) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct rows over all but ``ignore``.

    Each task keeps a fixed-size sketch, so the estimate needs no shuffle of the data. Rows
    holding nulls count: the whole row is hashed as one struct value.
    """
    rest = df.drop(*list(ignore))
    row = F.struct(*[_q(c) for c in rest.columns])
    return rest.agg(F.approx_count_distinct(row, rsd).cast("double").alias(name))
