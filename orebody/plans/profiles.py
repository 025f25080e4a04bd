"""Profiles of people and of companies: one search document each, gathered from all tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orebody.operators.dedup import first_per_key
from orebody.plans.cash import commodity_items, latest_reports, quarter_label
from orebody.schemas import COMPANY_ID, COMPANY_TICKER, MARKET_ID, PROJECT_ID, PROJECT_TICKER, TICKER

PERSON_TICKER = "ASXCode"


def clean_name(name: str | Column) -> Column:
    """A name in lower case with single spaces, null if blank. Any Unicode white space counts."""
    column = F.col(name) if isinstance(name, str) else name
    cleaned = F.lower(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))
    return F.when(cleaned != "", cleaned)


def _set(value: Column | str) -> Column:
    return F.sort_array(F.collect_set(value))


def people_directory(directors: DataFrame, shareholders: DataFrame) -> DataFrame:
    """One row per person or entity with the tickers they direct, have directed and hold shares in.

    ``insider_of`` lists companies whose board they sit on and whose shares they hold. Spellings that
    differ in case or spacing are one person, and so are namesakes.
    """
    ticker = F.col(PERSON_TICKER)
    boards = directors.select(
        clean_name("Contact").alias("person"), ticker.alias("directed"),
        F.when(F.col("Resigned").isNull(), ticker).alias("board"),
    )
    held = shareholders.select(clean_name("Contact").alias("person"), ticker.alias("held"))
    people = boards.unionByName(held, allowMissingColumns=True).where("person is not null").groupBy("person").agg(
        _set("directed").alias("director_of"), _set("board").alias("current_boards"), _set("held").alias("holder_of")
    )
    return people.withColumn("insider_of", F.array_intersect("current_boards", "holder_of"))


def company_profile(
    companies: DataFrame,
    market_data: DataFrame,
    financials: DataFrame,
    projects: DataFrame,
    capital_raises: DataFrame,
    directors: DataFrame,
) -> DataFrame:
    """One row per listed ticker: name, class, latest cap and quarter, projects, board and capital raised.

    Every part is first reduced to a row per ticker, partly before its shuffle, so that the joins are
    as small as the list of companies. Companies without data have nulls, empty arrays and 0 projects.
    """
    listed = first_per_key(companies, COMPANY_TICKER, [COMPANY_ID], ["Company_Name", "ERP"])
    latest = F.struct("EditDate", MARKET_ID, F.col("MarketCap").cast("double").alias("MarketCap"))
    caps = market_data.where("MarketCap is not null").groupBy(TICKER).agg(F.max(latest)["MarketCap"].alias("MarketCap"))
    last = F.max(F.struct("quarter", "BankBalance", "ProjectSpending"))
    quarters = latest_reports(financials).groupBy(TICKER).agg(last.alias("last")).select(
        TICKER, quarter_label(F.col("last.quarter")).alias("Period"), "last.BankBalance", "last.ProjectSpending"
    )
    owned = (
        projects.select(F.col(PROJECT_TICKER).alias(TICKER), PROJECT_ID, F.explode_outer(commodity_items()).alias("item"))
        .groupBy(TICKER).agg(F.countDistinct(PROJECT_ID).alias("Projects"), _set("item").alias("Commodities"))
    )
    board = (
        directors.where("Resigned is null").select(F.col(PERSON_TICKER).alias(TICKER), clean_name("Contact").alias("person"))
        .groupBy(TICKER).agg(_set("person").alias("Directors"))
    )
    raised = capital_raises.groupBy(TICKER).agg(F.sum("Amount").cast("double").alias("CapitalRaised"))
    parts = [listed.withColumnRenamed(COMPANY_TICKER, TICKER), caps, quarters, owned, board, raised]
    none = F.array().cast("array<string>")
    return reduce(lambda a, b: a.join(b, TICKER, "left"), parts).select(
        TICKER, "Company_Name", "ERP", "MarketCap", "Period", "BankBalance", "ProjectSpending",
        F.coalesce("Projects", F.lit(0)).cast("long").alias("Projects"),
        F.coalesce("Commodities", none).alias("Commodities"), F.coalesce("Directors", none).alias("Directors"),
        "CapitalRaised",
    )
