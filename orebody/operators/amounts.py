"""Sign handling of report amounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.schemas import MAGNITUDE_AMOUNTS


def absolute_amounts(df: DataFrame, cols: Iterable[str] = MAGNITUDE_AMOUNTS) -> DataFrame:
    """Replace each listed amount by its absolute value; nulls stay null. Fails on a missing column."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.withColumns({c: F.abs(F.col(f"`{c}`")) for c in cols})
