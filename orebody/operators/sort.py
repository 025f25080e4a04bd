"""Ordering of published rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_ticker(df: DataFrame, ticker: str = "ASX", then: Iterable[str] = ()) -> DataFrame:
    """Global ascending sort by ticker (code point order, nulls first), then by ``then``.

    A range-partitioned sort: at scale it samples the key, shuffles once and sorts each range in
    parallel. Range boundaries can only fall between distinct sort keys, so pass a row id in
    ``then``: a ticker holding a third of the rows is then spread over many ranges instead of
    one task. Use it as the last step only; sorts inside a plan are wasted work.
    """
    keys = [F.col(f"`{ticker}`").asc_nulls_first()] + [F.col(f"`{c}`").asc_nulls_first() for c in then]
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str] = ("ASX",)) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending, nulls first).

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each task keeps its own
    best ``n`` rows, so only ``n`` rows per task move, never the whole table.
    """
    keys = [F.col(f"`{c}`").asc_nulls_first() for c in order_by]
    return df.orderBy(*keys).limit(n)
