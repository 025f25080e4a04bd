"""JDBC sources and sinks.

``jdbc_scan`` reads a whole table. Without partition options JDBC reads run in one task, so
pass a numeric ``partition_column`` with its bounds to read in ``num_partitions`` parallel
range queries. ``jdbc_append`` appends rows; under a streaming ``foreachBatch`` it is
at-least-once (a replayed batch is appended again).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from orebody.operators.normalize import normalize_decimals


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    normalize: bool = True,
) -> DataFrame:
    """Read a whole database table (``dbo.T`` or ``T``), normalising decimals by default."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return normalize_decimals(df) if normalize else df


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append the rows of ``df`` to a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def database_reader(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    properties: Mapping[str, str] | None = None,
    partitions: Mapping[str, tuple[str, int, int, int]] | None = None,
) -> Callable[[str], DataFrame]:
    """A reader of source tables from a database, for ``orebody.sources.tables.Tables``.

    ``tables`` maps the library's table names to the database's; unlisted names are read as they are.
    ``partitions`` gives large tables an id column, its lowest and highest value and the number of
    parallel reads.
    """

    def read(name: str) -> DataFrame:
        column, lowest, highest, reads = (partitions or {}).get(name, (None, None, None, None))
        return jdbc_scan(
            spark, url, tables.get(name, name), properties, partition_column=column,
            lower_bound=lowest, upper_bound=highest, num_partitions=reads, normalize=False,
        )

    return read
