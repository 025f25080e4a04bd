"""Publishing datasets to search indices.

Each published dataset replaces the previous contents of one or more indices. The sink is a
Spark data source: the search connector (format ``org.elasticsearch.spark.sql``) in
production, or any file format for local runs, where an index is a folder under a base path.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orebody.session import stage, staged_rows

SEARCH_FORMAT = "org.elasticsearch.spark.sql"

# Index names per published subject. Daily and enriched jobs publish to the same indices
# (one variant per subject is chosen per run).
MARKET_TARGETS = [
    "marketdata_public", "marketdata_public_tier1", "marketdata_public_tier2",
    "asx_marketdata_tier1", "asx_marketdata_tier2",
]
PROJECT_TARGETS = [
    "projects", "projects_tier1", "projects_tier2", "asx_projects", "asx_projects_tier1",
    "asx_projects_tier2",
]
DASHBOARD_TARGETS = ["company_projects"]
RAISE_TARGETS = [
    "capitalraises", "capitalraises_tier1", "capitalraises_tier2", "asx_capitalraises",
    "asx_capitalraises_tier1", "asx_capitalraises_tier2",
]
DIRECTOR_TARGETS = ["asx_directors", "asx_directors_tier1", "asx_directors_tier2"]
FINANCIAL_TARGETS = ["asx_financials_tier1", "asx_financials_tier2"]
SHAREHOLDER_TARGETS = ["asx_shareholders_tier1", "asx_shareholders_tier2"]
FINANCIAL_TEST_TARGETS = ["asx_financials_test_tier1", "asx_financials_test_tier2"]
SHAREHOLDER_TEST_TARGETS = ["asx_test_shareholders_tier1", "asx_test_shareholders_tier2"]
PEOPLE_TARGETS = ["people"]
PROFILE_TARGETS = ["company_profiles"]

# Extra sink options of the financial documents: dates are not mapped as rich dates.
FINANCIAL_SINK_OPTIONS = {"es.mapping.rich.date": "false"}


def connector_options(
    nodes: str,
    port: int | str = 9200,
    user: str | None = None,
    password: str | None = None,
    ssl: bool = False,
    wan_only: bool = False,
) -> dict[str, str]:
    """Search-connector options for a cluster address, basic auth, SSL and WAN-only access."""
    opts = {
        "es.nodes": nodes,
        "es.port": str(port),
        "es.net.ssl": str(ssl).lower(),
        "es.nodes.wan.only": str(wan_only).lower(),
    }
    if user is not None:
        opts["es.net.http.auth.user"] = user
    if password is not None:
        opts["es.net.http.auth.pass"] = password
    return opts


@dataclass(frozen=True)
class SearchSink:
    """Where and how indices are written.

    ``format`` is the Spark data source; ``options`` are passed through unchanged (nodes,
    port, credentials, SSL, WAN-only for the search connector). With ``base_path`` set, an
    index is written to ``<base_path>/<index>`` (file formats); otherwise the index name is the
    save target (the search connector's resource). With ``reliable_staging`` (the default)
    fan-outs stage their rows in the shared checkpoint folder rather than in executor storage,
    so a lost executor never forces the whole dataset to be recomputed.
    """

    format: str = SEARCH_FORMAT
    options: Mapping[str, str] = field(default_factory=dict)
    base_path: str | None = None
    reliable_staging: bool = True

    def target(self, index: str) -> str:
        return os.path.join(self.base_path, index) if self.base_path else index


def index_options(df: DataFrame, sink: SearchSink, extra: Mapping[str, str] | None = None):
    """A writer for ``df`` with the sink's options plus per-dataset ``extra`` options."""
    opts = dict(sink.options)
    opts.update(extra or {})
    return df.write.format(sink.format).options(**opts).mode("overwrite")


def index_overwrite(
    df: DataFrame, index: str, sink: SearchSink, extra: Mapping[str, str] | None = None
) -> str:
    """Replace the contents of one index with ``df``. Returns the written target."""
    target = sink.target(index)
    index_options(df, sink, extra).save(target)
    return target


def index_fanout(
    df: DataFrame,
    indices: Sequence[str],
    sink: SearchSink,
    extra: Mapping[str, str] | None = None,
    reliable: bool | None = None,
    reread: bool = False,
) -> list[str]:
    """Write the same rows to every index in turn.

    The rows are computed once and kept for the duration of the fan-out, so every index receives
    the same rows even when the plan picks rows in an unspecified order. ``reliable=True`` keeps
    them as files in the shared work folder, ``False`` in executor storage; by default the sink
    decides. ``reread=True`` keeps nothing and runs the plan for every index: right for plans that
    only map their source's rows. Repeated index names are rejected.
    """
    indices = list(indices)
    if len(set(indices)) != len(indices):
        raise ValueError(f"repeated targets in one publish call: {indices}")
    if reread or len(indices) == 1:
        return [index_overwrite(df, index, sink, extra) for index in indices]
    if sink.reliable_staging if reliable is None else reliable:
        with staged_rows(df) as kept:
            return [index_overwrite(kept, index, sink, extra) for index in indices]
    kept = stage(df)
    try:
        return [index_overwrite(kept, index, sink, extra) for index in indices]
    finally:
        kept.unpersist()


def published_counts(
    spark: SparkSession, sink: SearchSink, entries: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read back published indices: one row ``(job, target, rows)`` per ``(job, index)`` entry.

    The counts are lazy scans of what was written, so they reflect the sink, not the plan.
    """
    frames = []
    for job, index in entries:
        published = spark.read.format(sink.format).options(**dict(sink.options)).load(sink.target(index))
        frames.append(
            published.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(job).alias("job"), F.lit(index).alias("target"), F.col("rows")
            )
        )
    if not frames:
        raise ValueError("nothing was published")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
