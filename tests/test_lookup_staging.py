"""Size-checked lookups: always read anew, computed once, broadcast again on reuse, never cached."""

import pytest
from pyspark.sql import functions as F

from orebody import jobs
from orebody.operators.joins import enrich_left, sized_broadcast
from tests.helpers import data_dir


def hints(df):
    return df._jdf.queryExecution().analyzed().toString().count("ResolvedHint (strategy=broadcast)")


def test_a_replaced_source_changes_the_next_result(spark, tmp_path):
    for name in ("companies", "market_data"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    first = {r.ERP for r in jobs.company_market_universe(spark, str(tmp_path)).collect()}
    changed = spark.read.parquet(f"{data_dir('sf0.001')}/companies.parquet").withColumn("ERP", F.lit("Changed"))
    changed.write.mode("overwrite").parquet(str(tmp_path / "companies.parquet"))
    assert "Changed" not in first
    assert {r.ERP for r in jobs.company_market_universe(spark, str(tmp_path)).collect()} == {"Changed"}


def test_a_reused_lookup_is_broadcast_again_and_nothing_is_cached(spark):
    spark.catalog.clearCache()
    facts = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    lookup = sized_broadcast(spark.createDataFrame([("a", 5)], "k string, w int"))
    assert sized_broadcast(lookup) is lookup
    joined = [enrich_left(facts, lookup, "k") for _ in range(2)]
    assert [hints(df) for df in joined] == [1, 1]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("limit", [1, 100])
def test_a_lookup_is_computed_once(spark, limit):
    """Also above the limit: every read of the returned frame gives the same random numbers."""
    lookup = sized_broadcast(spark.range(5).withColumn("r", F.rand()), max_rows=limit)
    assert sorted(lookup.collect()) == sorted(lookup.collect())
    assert hints(lookup) == (limit > 5)
