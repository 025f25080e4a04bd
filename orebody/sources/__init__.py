"""Table reads and dataset sinks."""

from orebody.sources.jdbc import database_reader, jdbc_append, jdbc_scan
from orebody.sources.search import (
    SearchSink,
    connector_options,
    index_fanout,
    index_options,
    index_overwrite,
    published_counts,
)
from orebody.sources.tables import Tables, read_raw, read_table, table_path

__all__ = [
    "database_reader",
    "SearchSink",
    "Tables",
    "connector_options",
    "index_fanout",
    "index_options",
    "index_overwrite",
    "jdbc_append",
    "jdbc_scan",
    "published_counts",
    "read_raw",
    "read_table",
    "table_path",
]
