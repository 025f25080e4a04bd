"""Period-label predicates.

Report periods are free labels (``2023Q1``, ``Q3 2022``, ``2022FY``, ``H1 2022``); they are
never parsed. A report is quarterly when its label contains ``Q1``..``Q4`` anywhere, compared
case-sensitively. Substring tests (rather than regular expressions) keep the predicate
pushable to Parquet and JDBC scans.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column

from orebody.functions._util import as_column

# Substrings that mark a quarterly report label.
QUARTER_MARKERS = ["Q1", "Q2", "Q3", "Q4"]


def contains_any(c: Column | str, labels: Iterable[str]) -> Column:
    """True when the text contains any of the labels (case-sensitive); null for null text."""
    col = as_column(c)
    labels = list(labels)
    if not labels:
        raise ValueError("at least one label is required")
    return reduce(lambda a, b: a | b, [col.contains(label) for label in labels])


def is_quarterly(c: Column | str = "Period") -> Column:
    """True when a period label names a quarter."""
    return contains_any(c, QUARTER_MARKERS)
