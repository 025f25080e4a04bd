"""Plan properties: no Python evaluation, filters and projections reach the scans, hot keys
are reduced before the shuffle, and lookups are broadcast instead of shuffling the facts."""

import contextlib
import io

import pytest

from orebody import jobs
from tests.helpers import data_dir

PUBLISHING = {"daily_load", "enriched_refresh", "publish_fanout", "event_ingest"}
DATASETS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__ and name not in PUBLISHING
)


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", DATASETS)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_projection_reaches_the_scan(spark):
    text = plan_text(jobs.report_spending(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<FinancialsID:bigint,ExplSpend:decimal(18,2),DevProdSpend:decimal(18,2)>" in text


def test_period_filter_reaches_the_scan(spark):
    text = plan_text(jobs.selected_period_financials(spark, data_dir("sf0.001")))
    assert "StringContains(Period,2023Q1)" in text and "StringContains(Period,2022Q4)" in text


def test_one_row_per_key_is_limited_before_the_shuffle(spark):
    text = plan_text(jobs.company_erp_lookup(spark, data_dir("sf0.001")))
    exchange = text.index("Exchange")
    assert "WindowGroupLimit" in text[exchange:]


def test_enriched_market_documents_do_not_shuffle_market_rows(spark):
    df = jobs.market_enriched(spark, data_dir("sf0.01"))
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin LeftOuter" in text and "BroadcastHashJoin Inner" in text
    assert "SortMergeJoin" not in text


def test_sort_spreads_a_hot_ticker_over_several_ranges(spark):
    from pyspark.sql import functions as F

    from orebody.operators import sort_by_ticker

    rows = [(i, "HOT" if i % 3 == 0 else f"T{i % 97:02d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, ASX string").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = sort_by_ticker(df, then=["id"]).withColumn("part", F.spark_partition_id())
        hot_parts = placed.where("ASX = 'HOT'").select("part").distinct().count()
        by_ticker_only = sort_by_ticker(df).withColumn("part", F.spark_partition_id())
        assert by_ticker_only.where("ASX = 'HOT'").select("part").distinct().count() == 1
        assert hot_parts > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_shuffle_fallback_splits_a_hot_ticker(spark):
    from orebody.operators import enrich_left, expand_universe

    facts = spark.createDataFrame(
        [(i, "HOT" if i % 3 == 0 else f"T{i % 50:02d}", float(i)) for i in range(30000)],
        "id long, k string, v double",
    )
    lookup = spark.createDataFrame([(f"T{i:02d}", i) for i in range(50)] + [("HOT", -1)], "k string, n int")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for df in (enrich_left(facts, lookup, "k", broadcast_max_rows=0),
                   expand_universe(lookup, facts, "k", broadcast_max_rows=0)):
            assert len(df.collect()) == 30000
            text = plan_text(df)
            assert "SortMergeJoin" in text and "skew=true" in text.replace(" ", "").lower()
    finally:
        for k in settings:
            spark.conf.unset(k)
