"""Every dataset with stated SQL returns the same rows as that SQL, on the regular and the
irregular (nulls, repeated rows and keys) table sets."""

import pytest

from orebody import jobs
from orebody.oracle import oracle_queries
from tests.helpers import assert_same_rows, data_dir

STATED = oracle_queries()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_stated_sql(spark, name, tables):
    base = data_dir(tables)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, STATED[name], base)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_holder_contact_estimate_within_five_percent(spark, tables):
    base = data_dir(tables)
    exact = spark.read.parquet(f"{base}/shareholders.parquet").where("Contact IS NOT NULL").select("Contact").distinct().count()
    estimate = jobs.holder_contact_count_approx(spark, base).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_start_cap_distinct_estimate_within_five_percent(spark, tables):
    base = data_dir(tables)
    exact = jobs.start_cap_distinct_count(spark, base).first()[0]
    estimate = jobs.start_cap_distinct_count_approx(spark, base).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_sorted_market_rows_are_in_ticker_order(spark):
    rows = jobs.market_sorted_by_ticker(spark, data_dir("odd")).collect()
    tickers = [r.ASX for r in rows]
    nulls = sum(t is None for t in tickers)
    assert all(t is None for t in tickers[:nulls])
    rest = [t.encode("utf-8") for t in tickers[nulls:]]
    assert rest == sorted(rest)
