"""Column-name helpers.

Projections by name go through ``selectExpr`` with quoted names: one expression string per
column instead of several Column objects, which keeps plan building cheap for wide tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def select_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Project ``df`` to the named columns, in order."""
    return df.selectExpr(*[quote(n) for n in names])
