"""Filling gaps in numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace null (and NaN) in numeric columns with ``value``; text and times keep nulls.

    Meant for previews only: published documents keep their nulls.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.na.fill(value, subset=numeric) if numeric else df
