"""Comparisons over the quarterly reports: subtotals, standing among peers, companies short of cash."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orebody.plans.cash import commodity_items, company_cash_history, latest_reports, quarter_label, quarter_number
from orebody.plans.lookups import company_erp_lookup
from orebody.schemas import REPORT_COUNTRY, TICKER

# Stands for a report without any commodity or country.
NOTHING = "None"
# Steps in which a standing is measured; it is off by one step at most.
STEPS = 250


def _or_nothing(items: Column) -> Column:
    return F.when(F.size(items) > 0, items).otherwise(F.array(F.lit(NOTHING)))


def spending_cube(financials: DataFrame) -> DataFrame:
    """Reporting companies and their spending by quarter, country and commodity, with every subtotal.

    A column that is summed over is null. Within a row each report counts once and in full, so rows are
    first reduced to one per report and combination, which also keeps the count of companies exact.
    """
    country = F.when(~F.col(REPORT_COUNTRY).rlike(r"(?U)^\s*\z"), F.col(REPORT_COUNTRY))
    countries = (
        financials.select(TICKER, quarter_number(F.col("Period")).alias("quarter"), F.col("EditDate").alias("edited"), country.alias("country"))
        .groupBy(TICKER, "quarter", "edited").agg(F.collect_set("country").alias("countries"))
    )
    reports = latest_reports(financials)
    same = [reports[TICKER] == countries[TICKER], reports["quarter"] == countries["quarter"], reports["EditDate"].eqNullSafe(countries["edited"])]
    parts = reports.join(countries, same).select(
        reports[TICKER].alias("company"), reports["quarter"], "ProjectSpending", quarter_label(reports["quarter"]).alias("Period"),
        F.explode(_or_nothing(F.col("countries"))).alias("Country"), _or_nothing(F.coalesce(commodity_items(), F.array())).alias("items"),
    ).withColumn("Commodity", F.explode("items"))
    of, report = ["Period", "Country", "Commodity"], ["company", "quarter"]
    sets = [[F.col(c) for c in (*kept, *report)] for n in range(len(of) + 1) for kept in combinations(of, n)]
    once = parts.groupingSets(sets, *of, *report).agg(F.first("ProjectSpending").alias("spending"))
    return once.groupBy(*of).agg(F.count_distinct("company").alias("Companies"), F.sum("spending").alias("ProjectSpending"))


def peer_percentiles(companies: DataFrame, financials: DataFrame, steps: int = STEPS) -> DataFrame:
    """Every company's cash and spending against the companies of its class in the same quarter.

    A standing is the share of peers with a lower value, in ``steps`` steps. It is read from quantiles
    that tasks sketch and merge, so a class of any size is never sorted in one place.
    """
    classes = company_erp_lookup(companies).where("ERP is not null")
    rows = company_cash_history(financials).select(TICKER, "Period", "BankBalance", "ProjectSpending").join(classes, TICKER)
    shares = [i / steps for i in range(1, steps + 1)]
    marks = lambda value: F.percentile_approx(value, shares, 40 * steps)
    peers = rows.groupBy("ERP", "Period").agg(
        F.count(F.lit(1)).alias("peers"), marks("BankBalance").alias("cash_marks"), marks("ProjectSpending").alias("spending_marks")
    )

    def standing(value: str, of: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.size(F.filter(of, lambda m: m < F.col(value))) / F.lit(steps))

    return rows.join(peers, ["ERP", "Period"]).select(
        TICKER, "Period", "ERP", "peers", standing("BankBalance", "cash_marks").alias("cash_standing"),
        standing("ProjectSpending", "spending_marks").alias("spending_standing"),
    )


def funding_watch(financials: DataFrame, capital_raises: DataFrame, limit: float = 2.0) -> DataFrame:
    """Companies whose cash, with what they raised since, lasts less than ``limit`` quarters.

    Looks at the latest quarter of each company only. Raises count from the next calendar quarter on.
    """
    last = F.max(F.struct("quarter", "BankBalance", "ProjectSpending"))
    latest = latest_reports(financials).groupBy(TICKER).agg(last.alias("last")).select(TICKER, "last.*")
    quarter = F.year("Raise_Date") * 4 + F.quarter("Raise_Date") - 1
    raised = capital_raises.groupBy(TICKER, quarter.alias("raised")).agg(F.sum(F.col("Amount").cast("double")).alias("Amount"))
    since = latest.select(TICKER, "quarter").join(raised, TICKER).where("raised > quarter").groupBy(TICKER).agg(F.sum("Amount").alias("since"))
    left = (F.col("BankBalance") + F.col("RaisedSince")) / F.col("ProjectSpending")
    return (
        latest.where("ProjectSpending != 0").join(since, TICKER, "left").withColumn("RaisedSince", F.coalesce("since", F.lit(0.0)))
        .select(TICKER, quarter_label(F.col("quarter")).alias("Period"), "BankBalance", "ProjectSpending", "RaisedSince", left.alias("QuartersLeft"))
        .where(F.col("QuartersLeft") < limit)
    )
