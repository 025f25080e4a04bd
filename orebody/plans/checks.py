"""Reconciliation and data-quality reports over the source tables.

These explain what the documents leave out (raises and market rows without a matching
ticker, non-quarterly periods), where a repeatable choice decides the outcome (duplicate
company tickers), and how many rows de-duplication keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.functions.periods import is_quarterly
from orebody.operators._names import select_names
from orebody.operators.dedup import approx_count_distinct_rows, count_distinct_rows
from orebody.operators.joins import sized_broadcast
from orebody.schemas import COMPANY_ID, COMPANY_TICKER, FINANCIALS_ID, MARKET_ID, PROJECT_TICKER, TICKER


def _unmatched(facts: DataFrame, ticker_source: DataFrame, source_ticker: str) -> DataFrame:
    """Fact rows whose ticker is null or matches no non-null ticker of the source."""
    known = (
        ticker_source.select(F.col(source_ticker).alias(TICKER))
        .where(F.col(TICKER).isNotNull())
        .distinct()
    )
    # The anti-join keeps null-ticker rows: null never matches.
    return select_names(facts.join(sized_broadcast(known), TICKER, "left_anti"), facts.columns)


def raises_without_project(capital_raises: DataFrame, projects: DataFrame) -> DataFrame:
    """Raises dropped by the enriched raise documents: RaiseID, ASX, Amount."""
    raises = capital_raises.select("RaiseID", TICKER, "Amount")
    return _unmatched(raises, projects, PROJECT_TICKER)


def market_rows_without_company(market_data: DataFrame, companies: DataFrame) -> DataFrame:
    """Market rows dropped by the enriched market documents: MarketDataID, ASX, MarketCap."""
    rows = market_data.select(MARKET_ID, TICKER, "MarketCap")
    return _unmatched(rows, companies, COMPANY_TICKER)


def duplicate_company_tickers(companies: DataFrame) -> DataFrame:
    """Tickers on two or more company rows: ASX, company_rows, kept_company_id (smallest id)."""
    return (
        companies.where(F.col(COMPANY_TICKER).isNotNull())
        .groupBy(F.col(COMPANY_TICKER).alias(TICKER))
        .agg(
            F.count(F.lit(1)).alias("company_rows"),
            F.min(COMPANY_ID).alias("kept_company_id"),
        )
        .where(F.col("company_rows") >= 2)
    )


def non_quarterly_periods(financials: DataFrame) -> DataFrame:
    """Period labels (null included) that the quarterly jobs leave out, with their row counts."""
    left_out = financials.where(F.coalesce(~is_quarterly("Period"), F.lit(True)))
    return left_out.groupBy("Period").agg(F.count(F.lit(1)).alias("row_count"))


def director_contact_count(directors: DataFrame) -> DataFrame:
    """One row, ``contacts``: distinct contact names (exact), null counted once if present."""
    return directors.select("Contact").distinct().agg(F.count(F.lit(1)).alias("contacts"))


def holder_contact_count_approx(shareholders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row, ``contacts_approx``: HyperLogLog++ estimate of distinct non-null contacts."""
    return shareholders.agg(
        F.approx_count_distinct("Contact", rsd).cast("double").alias("contacts_approx")
    )


def start_cap_distinct_count(start_caps: DataFrame) -> DataFrame:
    """One row, ``distinct_rows``: distinct start-cap records ignoring the row id."""
    return count_distinct_rows(start_caps, [MARKET_ID])


def start_cap_distinct_count_approx(start_caps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row, ``distinct_rows_approx``: estimate of ``start_cap_distinct_count``."""
    return approx_count_distinct_rows(start_caps, [MARKET_ID], rsd)


def financials_deduplicated(financials: DataFrame) -> DataFrame:
    """Report rows equal apart from the id collapse to one row carrying the smallest id."""
    others = [c for c in financials.columns if c != FINANCIALS_ID]
    folded = financials.groupBy(*[F.col(f"`{c}`") for c in others]).agg(
        F.min(FINANCIALS_ID).alias(FINANCIALS_ID)
    )
    return select_names(folded, financials.columns)
