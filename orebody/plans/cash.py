"""Cash and spending of the reporting companies by quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orebody.functions.amounts import project_spending_abs
from orebody.schemas import COMMODITY_LIST, FINANCIALS_ID, TICKER


def quarter_number(period: Column) -> Column:
    """Quarters since year 0 of a label written like 2023Q1 or Q1 2023; null for any other."""
    year = F.regexp_extract(period, r"^(?:(\d{4})Q[1-4]|Q[1-4] (\d{4}))\z", 1)
    other = F.regexp_extract(period, r"^(?:(\d{4})Q[1-4]|Q[1-4] (\d{4}))\z", 2)
    written = F.concat(year, other)
    quarter = F.regexp_extract(period, r"Q([1-4])", 1)
    return F.when(written != "", written.cast("int") * 4 + quarter.cast("int") - 1)


def quarter_label(quarter: Column) -> Column:
    """The label of a quarter number, written like 2023Q1."""
    return F.concat(F.lpad(F.floor(quarter / 4).cast("string"), 4, "0"), F.lit("Q"), (quarter % 4 + 1).cast("string"))


def commodity_items() -> Column:
    """The distinct items of a row's commodity list, trimmed; empty items are left out."""
    trimmed = F.transform(F.split(COMMODITY_LIST, "[;,]"), lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda c: c != ""))


def latest_reports(financials: DataFrame) -> DataFrame:
    """One report row per ticker and quarter: the last edited, then the last loaded.

    A restated report thus replaces the first one. Columns: ticker, ``quarter``, ``EditDate``,
    ``BankBalance``, ``ProjectSpending`` (null if a part is) and the commodity list.
    """
    rows = financials.select(
        TICKER, quarter_number(F.col("Period")).alias("quarter"), "EditDate", FINANCIALS_ID,
        F.col("BankBalance").cast("double").alias("BankBalance"),
        project_spending_abs().cast("double").alias("ProjectSpending"), COMMODITY_LIST,
    ).where(F.col(TICKER).isNotNull() & F.col("quarter").isNotNull())
    last = Window.partitionBy(TICKER, "quarter").orderBy(F.col("EditDate").desc_nulls_last(), F.col(FINANCIALS_ID).desc())
    return rows.withColumn("place", F.row_number().over(last)).where("place = 1").drop("place", FINANCIALS_ID)


def company_cash_history(financials: DataFrame) -> DataFrame:
    """Bank balance, its change, spending and quarters funded for every ticker and quarter.

    Changes need the calendar quarter before, yearly sums all four quarters; else they are null.
    """
    by_ticker = Window.partitionBy(TICKER).orderBy("quarter")
    before, year = by_ticker.rangeBetween(-1, -1), by_ticker.rangeBetween(-3, 0)
    spending = F.col("ProjectSpending")
    return latest_reports(financials).select(
        TICKER, quarter_label(F.col("quarter")).alias("Period"), "BankBalance", "ProjectSpending",
        (F.col("BankBalance") - F.max("BankBalance").over(before)).alias("BankBalanceChange"),
        F.when(F.count(spending).over(year) == 4, F.sum(spending).over(year)).alias("YearSpending"),
        F.when(spending != 0, F.col("BankBalance") / spending).alias("QuartersFunded"),
    )


def commodity_spending(financials: DataFrame) -> DataFrame:
    """Reporting companies and their project spending by quarter and commodity.

    A report counts in full under each of its commodities, and under null if it names none.
    """
    return (
        latest_reports(financials).select("quarter", "ProjectSpending", F.explode_outer(commodity_items()).alias("Commodity"))
        .groupBy("quarter", "Commodity")
        .agg(F.count(F.lit(1)).alias("Companies"), F.sum("ProjectSpending").alias("ProjectSpending"))
        .select(quarter_label(F.col("quarter")).alias("Period"), "Commodity", "Companies", "ProjectSpending")
    )
