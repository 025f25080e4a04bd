"""One-row-per-ticker lookups that enrich the documents.

Every lookup drops null tickers, compares tickers exactly (case and spaces count) and picks
its row by an explicit order (the source row id first), so the choice is repeatable across
runs and partitionings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.operators.dedup import first_per_key
from orebody.operators.filters import drop_incomplete
from orebody.schemas import (
    COMPANY_ID,
    COMPANY_TICKER,
    MARKET_ID,
    PROJECT_ID,
    PROJECT_TICKER,
    START_CAP_TICKER,
    START_CAP_VALUE,
    TICKER,
)


def _project_lookup(projects: DataFrame, cols: list[str]) -> DataFrame:
    first = first_per_key(projects, PROJECT_TICKER, [PROJECT_ID], cols)
    return first.withColumnRenamed(PROJECT_TICKER, TICKER)


def project_state_stage_name_lookup(projects: DataFrame) -> DataFrame:
    """ASX, Project_Location_State, Project_Stage, Project_Name of each ticker's first project."""
    return _project_lookup(projects, ["Project_Location_State", "Project_Stage", "Project_Name"])


def project_state_stage_lookup(projects: DataFrame) -> DataFrame:
    """ASX, Project_Location_State, Project_Stage of each ticker's first project."""
    return _project_lookup(projects, ["Project_Location_State", "Project_Stage"])


def project_stage_name_lookup(projects: DataFrame) -> DataFrame:
    """ASX, Project_Stage, Project_Name of each ticker's first project."""
    return _project_lookup(projects, ["Project_Stage", "Project_Name"])


def company_erp_lookup(companies: DataFrame) -> DataFrame:
    """ASX, ERP of each listed ticker's first company row: the universe of listed tickers."""
    first = first_per_key(companies, COMPANY_TICKER, [COMPANY_ID], ["ERP"])
    return first.withColumnRenamed(COMPANY_TICKER, TICKER)


def market_cap_lookup(market_data: DataFrame) -> DataFrame:
    """ASX, MarketCap from each ticker's first market row; the cap may be null."""
    return first_per_key(market_data, TICKER, [MARKET_ID], ["MarketCap"])


def known_market_cap_lookup(market_data: DataFrame) -> DataFrame:
    """ASX, MarketCap from each ticker's first market row that has a cap."""
    complete = drop_incomplete(market_data.select(MARKET_ID, TICKER, "MarketCap"), [TICKER, "MarketCap"])
    return first_per_key(complete, TICKER, [MARKET_ID], ["MarketCap"])


def start_cap_lookup(start_caps: DataFrame) -> DataFrame:
    """MarketCap (double, from the 32-bit float cap) and ticker of each ticker's first start cap."""
    complete = drop_incomplete(
        start_caps.select(MARKET_ID, START_CAP_TICKER, START_CAP_VALUE),
        [START_CAP_TICKER, START_CAP_VALUE],
    )
    first = first_per_key(complete, START_CAP_TICKER, [MARKET_ID], [START_CAP_VALUE])
    return first.select(
        F.col(START_CAP_VALUE).cast("double").alias("MarketCap"), F.col(START_CAP_TICKER)
    )
