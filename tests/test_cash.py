"""Cash history and commodity spending on small reports, and exact comparison of duplicates."""

import decimal

import pytest
from pyspark.sql import functions as F

from orebody import jobs
from orebody.plans.cash import commodity_spending, company_cash_history
from orebody.sources.tables import Tables, read_raw
from tests.helpers import data_dir

REPORT = (
    "FinancialsID long, ASX string, Period string, EditDate timestamp, BankBalance double, ExplSpend double, "
    "DevProdSpend double, Priority_Commodities string"
)


@pytest.fixture
def reports(spark):
    rows = [
        (1, "AAA", "2022Q4", None, 90.0, -10.0, 0.0, "Gold; Tin,,Gold"),
        (2, "AAA", "Q1 2023", None, 50.0, -30.0, 10.0, " Gold\t;\n"),
        (3, "AAA", "2023Q1", None, 60.0, -30.0, 10.0, " Gold\t;\n"),
        (4, "AAA", "2023Q2", None, -5.0, 0.0, 0.0, None),
        (5, "AAA", "2023Q3", None, 7.0, 1.0, 1.0, ","),
        (6, "AAA", "2024Q1", None, 8.0, None, 1.0, "gold"),
        (7, "BBB", "2023Q1", None, None, 5.0, 5.0, "Gold"),
        (8, None, "2023Q1", None, 1.0, 1.0, 1.0, "Gold"),
        (9, "AAA", "2023q1", None, 1.0, 1.0, 1.0, "Gold"),
        (10, "AAA", "2023Q1 ", None, 1.0, 1.0, 1.0, "Gold"),
        (11, "AAA", "2023Q1\n", None, 1.0, 1.0, 1.0, "Gold"),
    ]
    return spark.createDataFrame(rows, REPORT)


def test_cash_history(reports):
    assert sorted(map(tuple, company_cash_history(reports).collect())) == [
        ("AAA", "2022Q4", 90.0, 10.0, None, None, 9.0),
        ("AAA", "2023Q1", 60.0, 20.0, -30.0, None, 3.0),
        ("AAA", "2023Q2", -5.0, 0.0, -65.0, None, None),
        ("AAA", "2023Q3", 7.0, 2.0, 12.0, 32.0, 3.5),
        ("AAA", "2024Q1", 8.0, None, None, None, None),
        ("BBB", "2023Q1", None, 10.0, None, None, None),
    ]


def test_commodity_spending(reports):
    assert sorted(map(tuple, commodity_spending(reports).collect()), key=repr) == sorted([
        ("2022Q4", "Gold", 1, 10.0), ("2022Q4", "Tin", 1, 10.0), ("2023Q1", "Gold", 2, 30.0),
        ("2023Q2", None, 1, 0.0), ("2023Q3", None, 1, 2.0), ("2024Q1", "gold", 1, None),
    ], key=repr)


def test_the_last_edit_replaces_earlier_reports(reports):
    edited = reports.withColumn("EditDate", F.when(F.col("FinancialsID") == 2, F.lit("2024-01-01").cast("timestamp")))
    rows = {(r.ASX, r.Period): r.BankBalance for r in company_cash_history(edited).collect()}
    assert rows["AAA", "2023Q1"] == 50.0


def test_slightly_different_amounts_are_no_duplicates(spark, tmp_path):
    """16777216 and 16777217 are the same 32-bit number but different amounts."""
    report = read_raw(spark, data_dir("sf0.001"), "financials").limit(1)
    exact = [report.withColumns({"FinancialsID": F.lit(i).cast("long"), "StaffCosts": F.lit(decimal.Decimal(16777215 + i)).cast("decimal(18,0)")}) for i in (1, 2)]
    exact[0].union(exact[1]).write.parquet(str(tmp_path / "financials.parquet"))
    assert jobs.financials_deduplicated(spark, str(tmp_path)).count() == 2


def test_tables_from_a_reader(spark):
    base = data_dir("sf0.001")
    spaced = Tables(spark, reader=lambda name: read_raw(spark, base, name).withColumnRenamed("ASX_Codes", "ASX Codes"))
    assert spaced.projects.columns == Tables(spark, base).projects.columns
    with pytest.raises(ValueError):
        Tables(spark)
