"""Struct reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame


def flatten_struct(df: DataFrame, c: str) -> DataFrame:
    """Promote the fields of struct column ``c`` to top-level columns (one level deep)."""
    return df.select(f"`{c}`.*")
