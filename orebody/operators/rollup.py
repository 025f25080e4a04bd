"""Folding per-location rows into sets.

A report or project is stored as one row per location. The documents show it as one row with
sorted sets of its distinct non-null locations; the empty string counts as a location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.schemas import (
    PROJECT_AREA,
    PROJECT_COUNTRY,
    REPORT_AREA,
    REPORT_COLUMNS,
    REPORT_COUNTRY,
)


def _q(name: str):
    return F.col(f"`{name}`")


def rollup_sets(
    df: DataFrame,
    sets: Mapping[str, str],
    keys: Sequence[str] | None = None,
    unique_key: str | None = None,
) -> DataFrame:
    """Group on ``keys`` and collect each ``sets`` input into a sorted set.

    ``sets`` maps an output name to its input column. ``keys`` defaults to every column that is
    not a set input; nulls in keys group together. Output: the keys, then the sets, in order.
    The sets are built with a two-phase (map-side partial) ``collect_set``, so repeated rows
    and input order do not change the result.

    ``unique_key`` names a key column known to hold no value twice (a row id). Every group is
    then a single row, and the sets are built row by row with no shuffle at all.
    """
    inputs = list(sets.values())
    if keys is None:
        keys = [c for c in df.columns if c not in inputs]
    missing = [c for c in list(keys) + inputs if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    if unique_key is not None:
        if unique_key not in keys:
            raise ValueError(f"{unique_key} is not a group key")
        empty = F.array().cast("array<string>")
        per_row = [
            F.when(_q(src).isNull(), empty).otherwise(F.array(_q(src))).alias(out)
            for out, src in sets.items()
        ]
        return df.select(*[_q(k) for k in keys], *per_row)
    aggs = [F.sort_array(F.collect_set(_q(src))).alias(out) for out, src in sets.items()]
    return df.groupBy(*[_q(k) for k in keys]).agg(*aggs)


def rollup_report_locations(
    df: DataFrame, keys: Sequence[str] = tuple(REPORT_COLUMNS), extra_keys: Sequence[str] = ()
) -> DataFrame:
    """One row per quarterly report: the report columns plus sorted sets of areas and countries.

    Output sets: ``Project_Location_Area`` (from ``ProjectArea``) and ``ProjectCountry``.
    """
    return rollup_sets(
        df,
        {PROJECT_AREA: REPORT_AREA, REPORT_COUNTRY: REPORT_COUNTRY},
        list(keys) + list(extra_keys),
    )


def rollup_project_locations(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per project record: every other column plus sorted sets of areas and countries."""
    return rollup_sets(df, {PROJECT_AREA: PROJECT_AREA, PROJECT_COUNTRY: PROJECT_COUNTRY}, keys)
