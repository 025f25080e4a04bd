"""Publishing to file-format indices: overwrite, fan-out and the publishing runs."""

import os

import pytest

from orebody.plans import refresh
from orebody.plans.daily import market_daily
from orebody.session import shared_work_dir
from orebody.sources.search import (
    MARKET_TARGETS,
    SearchSink,
    index_fanout,
    index_overwrite,
    published_counts,
)
from orebody.sources.tables import Tables
from tests.helpers import data_dir


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_overwrite_replaces_previous_contents(spark, tmp_path):
    sink = SearchSink(format="parquet", base_path=str(tmp_path))
    index_overwrite(spark.createDataFrame([(1,), (2,), (3,)], "v int"), "idx", sink)
    index_overwrite(spark.createDataFrame([(9,)], "v int"), "idx", sink)
    assert _rows(spark, str(tmp_path / "idx")) == [(9,)]


def test_fanout_writes_the_same_rows_everywhere(spark, tmp_path):
    sink = SearchSink(format="parquet", base_path=str(tmp_path), reliable_staging=False)
    df = spark.range(100).selectExpr("id", "rand() AS r")
    written = index_fanout(df, ["a", "b", "c"], sink)
    assert len(written) == 3
    a, b, c = (_rows(spark, str(tmp_path / x)) for x in "abc")
    assert a == b == c and len(a) == 100


def test_reliable_fanout_stages_in_the_checkpoint_folder(spark, tmp_path):
    sink = SearchSink(format="parquet", base_path=str(tmp_path / "idx"), reliable_staging=True)
    df = spark.range(50).selectExpr("id", "rand() AS r")
    index_fanout(df, ["a", "b"], sink)
    a, b = (_rows(spark, str(tmp_path / "idx" / x)) for x in "ab")
    assert a == b and len(a) == 50


def test_fanout_rejects_repeated_targets(spark, tmp_path):
    sink = SearchSink(format="parquet", base_path=str(tmp_path))
    with pytest.raises(ValueError):
        index_fanout(spark.range(1), ["a", "a"], sink)


def test_sink_target_names():
    assert SearchSink().target("projects") == "projects"
    assert SearchSink(format="parquet", base_path="/x").target("projects") == "/x/projects"


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_daily_load_publishes_every_subject(spark, tmp_path, tables_name):
    sink = SearchSink(format="parquet", base_path=str(tmp_path))
    tables = Tables(spark, data_dir(tables_name))
    done = refresh.daily_load(tables, sink)
    assert len(done) == 28
    assert len({t for _, t in done}) == 28
    counts = {r.target: r.rows for r in published_counts(spark, sink, done).collect()}
    assert all(counts[t] == tables.market_data.count() for t in MARKET_TARGETS)
    assert counts["asx_financials_tier1"] == tables.financials.count()
    assert counts["asx_financials_test_tier2"] == tables.financials.count()


def test_enriched_refresh_publishes_seven_jobs(spark, tmp_path):
    spark.catalog.clearCache()
    sink = SearchSink(format="parquet", base_path=str(tmp_path))
    tables = Tables(spark, data_dir("sf0.001"))
    done = refresh.enriched_refresh(tables, sink)
    assert [j for j, _ in done].count("market_enriched") == 5
    assert {j for j, _ in done} == {
        "market_enriched", "projects_enriched", "company_projects", "financials_enriched",
        "capital_raises_enriched", "directors_enriched", "shareholders_enriched",
    }
    assert not spark.sparkContext._jsc.getPersistentRDDs().values()
    # The shared lookups, snapshot and report groups give the same documents as the jobs alone.
    from orebody import jobs

    for job, index in [("financials_enriched", "asx_financials_tier1"), ("market_enriched", "marketdata_public"),
                       ("shareholders_enriched", "asx_shareholders_tier2")]:
        alone = getattr(jobs, job)(spark, data_dir("sf0.001"))
        published = spark.read.parquet(str(tmp_path / index)).select(*alone.columns)
        assert sorted(map(repr, published.collect())) == sorted(map(repr, alone.collect()))


def test_market_fanout_gives_every_index_the_daily_documents(spark, tmp_path):
    sink = SearchSink(format="parquet", base_path=str(tmp_path))
    tables = Tables(spark, data_dir("odd"))
    refresh.publish_fanout(tables, sink)
    expected = sorted(map(repr, market_daily(tables.market_data).collect()))
    for index in MARKET_TARGETS:
        assert sorted(map(repr, spark.read.parquet(str(tmp_path / index)).collect())) == expected


def test_a_fanout_leaves_no_staged_copy(spark, tmp_path):
    sink = SearchSink(format="parquet", base_path=str(tmp_path))
    before = set(os.listdir(shared_work_dir(spark).removeprefix("file:")))
    index_fanout(spark.range(9), ["a", "b"], sink)
    assert set(os.listdir(shared_work_dir(spark).removeprefix("file:"))) == before


def test_dataset_options_reach_the_writer(spark, tmp_path):
    """The option asks the Parquet writer for another compression, which shows in the file names."""
    sink = SearchSink(format="parquet", base_path=str(tmp_path), options={"compression": "snappy"})
    index_fanout(spark.range(3), ["a", "b"], sink, {"compression": "gzip"})
    files = [f for i in "ab" for f in os.listdir(tmp_path / i) if f.endswith(".parquet")]
    assert files and all(f.endswith(".gz.parquet") for f in files)
