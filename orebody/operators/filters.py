"""Row filters. Each is a single predicate that Catalyst can push to the scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.functions.periods import contains_any, is_quarterly


def quarterly_only(df: DataFrame, period: str = "Period") -> DataFrame:
    """Keep rows whose period label contains Q1..Q4 (case-sensitive); drops null labels."""
    return df.where(is_quarterly(period))


def in_periods(df: DataFrame, periods: Iterable[str], period: str = "Period") -> DataFrame:
    """Keep rows whose period label contains any of ``periods`` (case-sensitive)."""
    return df.where(contains_any(period, periods))


def drop_blank_sets(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose array is exactly ``[""]``; ``[]`` and ``["", "WA"]`` stay."""
    c = F.col(f"`{col}`")
    return df.where(c.isNull() | (c != F.array(F.lit(""))))


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or NaN."""
    return df.dropna(subset=list(cols))
