"""Daily documents: each subject reloaded whole with light reshaping and no enrichment.

Apart from the contact de-duplication (a shuffle on the contact name) and the start-cap join
(a broadcast lookup), each job is a single map-only pass over its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.functions.lists import split_commodities, split_locations
from orebody.operators._names import select_names
from orebody.operators.columns import fill_numeric
from orebody.operators.dedup import dedupe_by_key
from orebody.operators.joins import enrich_left, sized_broadcasts
from orebody.operators.sort import preview
from orebody.plans.lookups import market_cap_lookup, project_state_stage_lookup, start_cap_lookup
from orebody.schemas import (
    COMMODITY_LIST,
    DIRECTOR_ID,
    HOLDER_ID,
    MARKET_ID,
    PERSON_TICKER,
    PROJECT_TICKER,
    START_CAP_TICKER,
    TICKER,
)


def split_market_lists(market_data: DataFrame) -> DataFrame:
    """Market rows with ProjectArea and ProjectCountry split as locations and
    Priority_Commodities split as commodities."""
    return market_data.withColumns(
        {
            "ProjectArea": split_locations("ProjectArea"),
            "ProjectCountry": split_locations("ProjectCountry"),
            COMMODITY_LIST: split_commodities(COMMODITY_LIST),
        }
    )


def market_daily(market_data: DataFrame) -> DataFrame:
    """Every market row (unknown and null tickers included) with its lists split."""
    return split_market_lists(market_data)


def projects_daily(projects: DataFrame) -> DataFrame:
    """Every project row with priority commodities split; the ticker stays ``ASX_Codes``."""
    return projects.withColumn(COMMODITY_LIST, split_commodities(COMMODITY_LIST))


def capital_raises_daily(capital_raises: DataFrame) -> DataFrame:
    """Every capital raise row, decimals normalised (done by the read)."""
    return capital_raises


def directors_daily(directors: DataFrame) -> DataFrame:
    """One director row per distinct contact name (exact; null is one name): the smallest id."""
    return dedupe_by_key(directors, ["Contact"], [DIRECTOR_ID])


def shareholders_daily(shareholders: DataFrame) -> DataFrame:
    """One shareholder row per distinct contact name (exact; null is one name): the smallest id."""
    return dedupe_by_key(shareholders, ["Contact"], [HOLDER_ID])


def directors_by_contact(directors: DataFrame) -> DataFrame:
    """As ``directors_daily``, with the ticker under its common name ``ASX``."""
    return directors_daily(directors).withColumnRenamed(PERSON_TICKER, TICKER)


def shareholders_by_contact(shareholders: DataFrame) -> DataFrame:
    """As ``shareholders_daily``, with the ticker under its common name ``ASX``."""
    return shareholders_daily(shareholders).withColumnRenamed(PERSON_TICKER, TICKER)


def financials_daily(
    financials: DataFrame, start_caps: DataFrame, caps: DataFrame | None = None
) -> DataFrame:
    """Every report row of every period, signs kept, with the ticker's opening market cap."""
    caps = caps if caps is not None else start_cap_lookup(start_caps)
    (lookup,) = sized_broadcasts([caps.withColumnRenamed(START_CAP_TICKER, TICKER)])
    joined = enrich_left(financials, lookup, TICKER)
    return select_names(joined, financials.columns + ["MarketCap"])


def market_with_project(
    market_data: DataFrame, projects: DataFrame, project1: DataFrame | None = None
) -> DataFrame:
    """Every market row with its ticker's first project state and stage, lists split."""
    project1 = project1 if project1 is not None else project_state_stage_lookup(projects)
    joined = enrich_left(market_data, project1, TICKER)
    ordered = select_names(joined, market_data.columns + ["Project_Location_State", "Project_Stage"])
    return split_market_lists(ordered)


def projects_with_cap(
    projects: DataFrame, market_data: DataFrame, cap1: DataFrame | None = None
) -> DataFrame:
    """Every project row with its ticker's first market cap; ticker renamed ``ASX``."""
    cap1 = cap1 if cap1 is not None else market_cap_lookup(market_data)
    renamed = projects.withColumnRenamed(PROJECT_TICKER, TICKER)
    joined = enrich_left(renamed, cap1, TICKER)
    ordered = select_names(joined, renamed.columns + ["MarketCap"])
    return ordered.withColumn(COMMODITY_LIST, split_commodities(COMMODITY_LIST))


def market_preview(market_data: DataFrame, projects: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` market rows with project state and stage by ticker, gaps shown as zero.

    For a quick look only: the zeros never reach published documents.
    """
    first = preview(market_data, n, [TICKER, MARKET_ID])
    # At most n tickers, so only their projects are looked up.
    tickers = first.select(F.col(TICKER).alias(PROJECT_TICKER)).distinct()
    wanted = projects.join(F.broadcast(tickers), PROJECT_TICKER, "left_semi")
    return preview(fill_numeric(market_with_project(first, wanted), 0), n, [TICKER, MARKET_ID])
