"""Command line: run a publishing run or write one dataset.

    python -m orebody daily   --base /data/snapshot --out /data/indices [--format parquet]
    python -m orebody refresh --base /data/snapshot --out /data/indices
    python -m orebody profiles --base /data/snapshot --out /data/indices
    python -m orebody dataset market_enriched --base /data/snapshot --out /data/market
    python -m orebody dataset market_enriched --base /data/snapshot --explain
    python -m orebody daily   --database jdbc:... --table financials=dbo.Financials --login user=... --out /data/indices
    python -m orebody changes --base /data/snapshot --out /data/documents
    python -m orebody ingest  --brokers host:9092 --out /data/events --state /data/state

``--database`` reads the tables of a run from a database instead of a folder; ``--table`` gives the names
that differ there and ``--login`` the driver's properties. ``changes`` publishes all documents the first
time and afterwards only those that changed. ``ingest`` appends events of the message topics until it is
stopped, and goes on from there when started again; ``--log`` replays a folder of stored messages instead.

On a cluster, ship the package (``--py-files orebody.zip``) and submit ``orebody/__main__.py``
with the same arguments.
With ``--format org.elasticsearch.spark.sql`` and no ``--out``, indices are written through the
search connector; ``--option key=value`` passes connector options (nodes, port, credentials).
The session settings (master, resources, ``spark.checkpoint.dir``) come from the launcher.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orebody import jobs
from orebody.plans import refresh
from orebody.session import RECOMMENDED_CONF
from orebody.sources.jdbc import database_reader
from orebody.sources.search import SEARCH_FORMAT, SearchSink
from orebody.sources.tables import Tables
from orebody.streaming import events

RUNS = {"daily": refresh.daily_load, "refresh": refresh.enriched_refresh, "profiles": refresh.profile_refresh}


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--option needs key=value, got {pair!r}")
        out[key] = value
    return out


def _tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """The source tables of a run, from a folder or a database."""
    if args.database:
        return Tables(spark, reader=database_reader(spark, args.database, _options(args.table), _options(args.login)))
    return Tables(spark, args.base)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append events and quarantined messages under the output folder."""
    if args.log:
        stream, trigger = events.log_file_stream(spark, args.log, spark.read.parquet(args.log).schema), {"availableNow": True}
    else:
        stream, trigger = events.topic_stream(spark, args.brokers, args.prefix, _options(args.option)), None
    sink = events.quarantining_sink(
        events.batch_folder_sink(f"{args.out}/events"), events.batch_folder_sink(f"{args.out}/quarantine")
    )
    events.event_ingest(stream, sink, args.state, args.prefix, trigger, decode=False).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orebody")
    parser.add_argument("what", choices=[*RUNS, "changes", "ingest", "dataset"])
    parser.add_argument("name", nargs="?", help="dataset name (with 'dataset')")
    parser.add_argument("--base", help="folder holding <table>.parquet")
    parser.add_argument("--database", help="JDBC address to read the tables from instead")
    parser.add_argument("--table", action="append", default=[], help="table name in the database, name=dbo.Name")
    parser.add_argument("--login", action="append", default=[], help="database property key=value")
    parser.add_argument("--brokers", help="message brokers (with 'ingest')")
    parser.add_argument("--log", help="folder of stored messages to ingest instead")
    parser.add_argument("--prefix", default=events.DEFAULT_TOPIC_PREFIX, help="topic prefix (with 'ingest')")
    parser.add_argument("--state", help="folder in which 'ingest' keeps its place")
    parser.add_argument("--out", help="output folder (file formats)")
    parser.add_argument("--format", default=None, help="sink format (default parquet with --out)")
    parser.add_argument("--option", action="append", default=[], help="sink option key=value")
    parser.add_argument("--explain", action="store_true", help="print the dataset's plan instead of writing it")
    parser.add_argument(
        "--in-memory", action="store_true", help="stage shared data in executor storage, not checkpoints"
    )
    args = parser.parse_args(argv)
    if args.what == "ingest":
        if not (args.out and args.state and bool(args.brokers) != bool(args.log)):
            parser.error("ingest needs --out, --state and either --brokers or --log")
    elif bool(args.base) == bool(args.database) or (args.what == "dataset" and not args.base):
        parser.error("give either --base or --database (a dataset needs --base)")
    if args.what == "changes" and not args.out:
        parser.error("changes needs --out")

    builder = SparkSession.builder.appName(f"orebody-{args.what}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    fmt = args.format or ("parquet" if args.out else SEARCH_FORMAT)

    if args.what == "ingest":
        _ingest(spark, args)
        return 0

    if args.what == "changes":
        tables = _tables(spark, args)
        if all(store.exists() for store in refresh.daily_stores(spark, args.out).values()):
            refresh.publish_changes(tables, args.out).groupBy("dataset", "change").count().show(100, False)
        else:
            refresh.first_publication(tables, args.out)
        return 0

    if args.what == "dataset":
        fn = getattr(jobs, args.name or "", None)
        if not callable(fn) or args.name.startswith("_"):
            raise SystemExit(f"unknown dataset {args.name!r}")
        if args.explain:
            fn(spark, args.base).explain("formatted")
            return 0
        if not args.out:
            raise SystemExit("--out is required for a dataset")
        fn(spark, args.base).write.mode("overwrite").format(fmt).options(**_options(args.option)).save(args.out)
        return 0

    sink = SearchSink(format=fmt, options=_options(args.option), base_path=args.out,
                      reliable_staging=not args.in_memory)
    for job, target in RUNS[args.what](_tables(spark, args), sink):
        print(f"{job}\t{sink.target(target)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
