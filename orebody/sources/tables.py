"""Reading the source tables.

Every table is read whole (a daily full snapshot) and passes through ``normalize_decimals``
right after the scan. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet or JDBC scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orebody.operators.normalize import normalize_decimals

# Source tables of the batch jobs.
BATCH_TABLES = [
    "companies", "market_data", "projects", "financials", "capital_raises", "directors",
    "shareholders", "start_caps",
]
# Raw message log of the event topics.
EVENT_LOG = "event_messages"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` as stored (decimals kept exact)."""
    return spark.read.parquet(table_path(base, name))


def read_table(spark: SparkSession, base: str, name: str, exact: bool = False) -> DataFrame:
    """Read table ``name`` with decimals normalised to floating types."""
    return normalize_decimals(read_raw(spark, base, name), exact=exact)


TableReader = Callable[[str], DataFrame]


def underscored(df: DataFrame) -> DataFrame:
    """``df`` with underscores for the spaces in its column names, as the plans expect them."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


class Tables:
    """The source tables, read on demand and normalised.

    They come from Parquet files under ``base``, or from ``reader``, a function of the table's name:
    for a database, ``orebody.sources.jdbc.database_reader``. Spaces in column names become
    underscores.
    """

    def __init__(
        self, spark: SparkSession, base: str | None = None, exact: bool = False, reader: TableReader | None = None
    ):
        if (base is None) == (reader is None):
            raise ValueError("give either a folder or a reader")
        self.spark = spark
        self.exact = exact
        self.raw = reader or (lambda name: read_raw(spark, base, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return normalize_decimals(underscored(self.raw(name)), exact=self.exact)
