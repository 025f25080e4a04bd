"""Enriched search documents: each subject joined with lookups and the financial snapshot.

Each function takes normalised source frames and returns one lazy frame. Lookups and the
snapshot can be passed in prebuilt, so a refresh computes them once for all jobs. Tickers
match exactly and null never matches. Every lookup is one row per ticker, so the joins are
broadcast behind a row-count check and the fact tables are scanned once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.functions.amounts import project_spending, project_spending_abs
from orebody.functions.lists import split_commodities, split_commodities_clean, split_locations
from orebody.operators._names import select_names
from orebody.operators.amounts import absolute_amounts
from orebody.operators.filters import drop_blank_sets, in_periods, quarterly_only
from orebody.operators.joins import (
    enrich_left,
    enrich_right,
    expand_universe,
    join_periods,
    sized_broadcasts,
    universe_right,
)
from orebody.operators.rollup import rollup_project_locations, rollup_sets
from orebody.plans.lookups import (
    company_erp_lookup,
    known_market_cap_lookup,
    market_cap_lookup,
    project_stage_name_lookup,
    project_state_stage_lookup,
    project_state_stage_name_lookup,
)
from orebody.plans.snapshot import (
    REPORT_FIRST_ID,
    financial_snapshot,
    financial_snapshot_raw,
    report_groups,
)
from orebody.schemas import (
    COMMODITY_LIST,
    DASHBOARD_COLUMNS,
    DASHBOARD_PERIODS,
    HOLDER_ID,
    MAGNITUDE_AMOUNTS,
    PERSON_TICKER,
    PROJECT_AREA,
    PROJECT_COUNTRY,
    PROJECT_TICKER,
    REPORT_COLUMNS,
    REPORT_COUNTRY,
    SNAPSHOT_AMOUNTS,
    TICKER,
)


def _q(name: str):
    return F.col(f"`{name}`")


def _ordered(df: DataFrame, first: Sequence[str], last: Sequence[str] = ()) -> DataFrame:
    """Put ``first`` columns first and ``last`` columns last, the rest in between in order."""
    placed = set(first) | set(last)
    middle = [c for c in df.columns if c not in placed]
    return select_names(df, list(first) + middle + list(last))


def _with_spending(df: DataFrame) -> DataFrame:
    return df.withColumn("ProjectSpending", project_spending())


def _split_market_lists(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "ProjectArea": split_locations("ProjectArea"),
            "ProjectCountry": split_locations("ProjectCountry"),
            COMMODITY_LIST: split_commodities(COMMODITY_LIST),
        }
    )


def company_market_universe(
    companies: DataFrame, market_data: DataFrame, company1: DataFrame | None = None
) -> DataFrame:
    """ERP, ASX and market columns for every listed ticker (one empty row when it has none)."""
    company1 = company1 if company1 is not None else company_erp_lookup(companies)
    (company1,) = sized_broadcasts([company1])
    universe = expand_universe(company1, market_data, TICKER)
    return _ordered(universe, ["ERP", TICKER])


def market_enriched(
    companies: DataFrame,
    market_data: DataFrame,
    projects: DataFrame,
    financials: DataFrame,
    company1: DataFrame | None = None,
    project1: DataFrame | None = None,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Market documents: each listed company's market rows with first project, ERP and snapshot.

    Projects attach to market rows before the company universe is taken, so a company with
    projects but no market row gets one row with null market and project columns.
    """
    company1 = company1 if company1 is not None else company_erp_lookup(companies)
    project1 = project1 if project1 is not None else project_state_stage_name_lookup(projects)
    snapshot = snapshot if snapshot is not None else financial_snapshot(financials)
    company1, project1, snapshot = sized_broadcasts([company1, project1, snapshot])
    with_project = enrich_left(market_data, project1, TICKER)
    universe = expand_universe(company1, with_project, TICKER)
    docs = _with_spending(enrich_right(snapshot, universe, TICKER))
    docs = _split_market_lists(docs)
    return _ordered(
        docs,
        SNAPSHOT_AMOUNTS + ["ERP", TICKER],
        ["Project_Location_State", "Project_Stage", "Project_Name", "ProjectSpending"],
    )


def _company_projects_base(
    companies: DataFrame,
    projects: DataFrame,
    market_data: DataFrame,
    company1: DataFrame | None,
    cap1: DataFrame | None,
) -> DataFrame:
    """ASX, ERP, the project columns and MarketCap for every listed ticker."""
    company1 = company1 if company1 is not None else company_erp_lookup(companies)
    cap1 = cap1 if cap1 is not None else market_cap_lookup(market_data)
    company1, cap1 = sized_broadcasts([company1, cap1])
    with_cap = enrich_left(projects.withColumnRenamed(PROJECT_TICKER, TICKER), cap1, TICKER)
    return expand_universe(company1, with_cap, TICKER)


def projects_enriched(
    companies: DataFrame,
    projects: DataFrame,
    market_data: DataFrame,
    financials: DataFrame,
    company1: DataFrame | None = None,
    cap1: DataFrame | None = None,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Project documents: each listed company's project rows with cap, ERP and snapshot.

    The cap attaches to project rows first, so a company without projects has a null cap.
    Priority commodities are stripped, split and cleaned of empty items.
    """
    company1 = company1 if company1 is not None else company_erp_lookup(companies)
    cap1 = cap1 if cap1 is not None else market_cap_lookup(market_data)
    snapshot = snapshot if snapshot is not None else financial_snapshot(financials)
    company1, cap1, snapshot = sized_broadcasts([company1, cap1, snapshot])
    base = _company_projects_base(companies, projects, market_data, company1, cap1)
    docs = _with_spending(enrich_right(snapshot, base, TICKER))
    docs = docs.withColumn(COMMODITY_LIST, split_commodities_clean(COMMODITY_LIST))
    return _ordered(docs, SNAPSHOT_AMOUNTS + ["ERP", TICKER], ["MarketCap", "ProjectSpending"])


def project_report_pairs(
    projects: DataFrame, financials: DataFrame, periods: Sequence[str] = DASHBOARD_PERIODS
) -> DataFrame:
    """Every (project row, report row) pair of a ticker in the selected quarters."""
    proj = projects.select(
        "ProjectsID", "CommoditiesID", F.col(PROJECT_TICKER).alias(TICKER)
    ).where(F.col(TICKER).isNotNull())
    reports = in_periods(financials, periods).select(
        "FinancialsID", "Period", TICKER, "BankBalance", "ExplSpend", "DevProdSpend"
    )
    pairs = join_periods(proj, reports, TICKER)
    return pairs.select(
        "ProjectsID", "CommoditiesID", TICKER, "FinancialsID", "Period", "BankBalance",
        "ExplSpend", "DevProdSpend",
    )


def company_projects(
    companies: DataFrame,
    projects: DataFrame,
    market_data: DataFrame,
    financials: DataFrame,
    periods: Sequence[str] = DASHBOARD_PERIODS,
    company1: DataFrame | None = None,
    cap1: DataFrame | None = None,
) -> DataFrame:
    """Dashboard rows: each company project's locations with its figures in the chosen quarters.

    Semantics: pair every company-project row with every report row of its ticker in the
    chosen quarters, fold the pairs over the two project location columns into sorted sets,
    take |ExplSpend + DevProdSpend|, keep 12 columns, drop repeated rows, then split the
    commodities (so rows may repeat after the split).

    Plan: the location sets of a pair group depend only on the project part of the pair, so
    the project rows of listed tickers are folded first (one shuffle of those rows), and the
    reports are reduced to their distinct (ticker, balance, spending) values in the chosen
    quarters before the many-to-many join. Period and the signed amounts are not output, so
    rows that differ only in them would collapse in the final de-duplication anyway.
    """
    company1 = company1 if company1 is not None else company_erp_lookup(companies)
    cap1 = cap1 if cap1 is not None else market_cap_lookup(market_data)
    company1, cap1 = sized_broadcasts([company1, cap1])
    # Only listed tickers survive the universe join; dropping the other project rows first
    # (a map-side semi-join against the broadcast tickers) shrinks the fold's shuffle and
    # leaves every kept group unchanged, since the ticker is part of the group key.
    listed = company1.select(F.col(TICKER).alias(PROJECT_TICKER))
    folded = rollup_project_locations(projects.join(listed, PROJECT_TICKER, "left_semi"))
    base = _company_projects_base(companies, folded, market_data, company1, cap1)
    base = base.withColumns(
        {
            PROJECT_AREA: F.coalesce(_q(PROJECT_AREA), F.array().cast("array<string>")),
            PROJECT_COUNTRY: F.coalesce(_q(PROJECT_COUNTRY), F.array().cast("array<string>")),
        }
    )
    keep = [c for c in DASHBOARD_COLUMNS if c not in ("BankBalance", "ProjectSpending")]
    base = select_names(base, keep)
    reports = (
        in_periods(financials, periods)
        .where(F.col(TICKER).isNotNull())
        .select(TICKER, "BankBalance", project_spending_abs().alias("ProjectSpending"))
        .distinct()
    )
    rows = select_names(join_periods(base, reports, TICKER), DASHBOARD_COLUMNS)
    return rows.distinct().withColumn(COMMODITY_LIST, split_commodities_clean(COMMODITY_LIST))


def known_cap_quarterly_reports(
    market_data: DataFrame, financials: DataFrame, caps: DataFrame | None = None
) -> DataFrame:
    """Every ticker with a known cap and each of its quarterly rows (one placeholder when none)."""
    caps = caps if caps is not None else known_market_cap_lookup(market_data)
    (caps,) = sized_broadcasts([caps])
    joined = universe_right(quarterly_only(financials), caps, TICKER)
    return _ordered(joined, [TICKER, "MarketCap"])


def financials_enriched(
    financials: DataFrame,
    market_data: DataFrame,
    caps: DataFrame | None = None,
    report_columns: Sequence[str] = REPORT_COLUMNS,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Quarterly report documents of tickers with a known cap, locations folded into sets.

    A cap ticker without quarterly reports gets one placeholder row (its sets are ``[]``).
    Reports whose only area is the empty string are dropped. ProjectSpending is the magnitude
    of the signed sum, taken before the fourteen amounts become magnitudes.

    The reports are folded first (``report_groups``, reusable from a refresh) and then joined
    to the caps: the cap depends on the ticker alone, so folding before or after the join
    gives the same groups, and the join then touches one row per report.
    """
    caps = caps if caps is not None else known_market_cap_lookup(market_data)
    (caps,) = sized_broadcasts([caps])
    groups = groups if groups is not None else report_groups(financials, report_columns)
    joined = universe_right(groups.drop(REPORT_FIRST_ID), caps, TICKER)
    empty = F.array().cast("array<string>")
    folded = joined.withColumns(
        {
            PROJECT_AREA: F.coalesce(_q(PROJECT_AREA), empty),
            REPORT_COUNTRY: F.coalesce(_q(REPORT_COUNTRY), empty),
        }
    )
    docs = drop_blank_sets(folded, PROJECT_AREA)
    docs = docs.withColumn("ProjectSpending", project_spending_abs())
    docs = absolute_amounts(docs, [c for c in MAGNITUDE_AMOUNTS if c in report_columns])
    docs = docs.withColumn(COMMODITY_LIST, split_commodities(COMMODITY_LIST))
    return _ordered(
        docs,
        ["Period", TICKER, "EditDate", "AnnDate", "BankBalance"] + MAGNITUDE_AMOUNTS,
        [COMMODITY_LIST, "MarketCap", PROJECT_AREA, REPORT_COUNTRY, "ProjectSpending"],
    )


def capital_raises_enriched(
    capital_raises: DataFrame,
    projects: DataFrame,
    financials: DataFrame,
    project1: DataFrame | None = None,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Raise documents for tickers with a project: project state and stage plus the snapshot."""
    project1 = project1 if project1 is not None else project_state_stage_lookup(projects)
    snapshot = snapshot if snapshot is not None else financial_snapshot(financials)
    project1, snapshot = sized_broadcasts([project1, snapshot])
    universe = expand_universe(project1, capital_raises, TICKER)
    docs = _with_spending(enrich_right(snapshot, universe, TICKER))
    return _ordered(
        docs,
        SNAPSHOT_AMOUNTS + ["Project_Location_State", "Project_Stage", TICKER],
        ["ProjectSpending"],
    )


def _person_lookups(project1: DataFrame, snapshot: DataFrame) -> list[DataFrame]:
    lookup = project1.withColumnRenamed("Project_Stage", "ProjectStage")
    return sized_broadcasts([lookup, snapshot])


def _person_universe(people: DataFrame, lookup: DataFrame) -> DataFrame:
    return expand_universe(lookup, people.withColumnRenamed(PERSON_TICKER, TICKER), TICKER)


def directors_enriched(
    directors: DataFrame,
    projects: DataFrame,
    financials: DataFrame,
    project1: DataFrame | None = None,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Director documents for tickers with a project: stage, name and snapshot. Contacts repeat."""
    project1 = project1 if project1 is not None else project_stage_name_lookup(projects)
    snapshot = snapshot if snapshot is not None else financial_snapshot(financials)
    lookup, snapshot = _person_lookups(project1, snapshot)
    docs = _with_spending(enrich_right(snapshot, _person_universe(directors, lookup), TICKER))
    return _ordered(
        docs, SNAPSHOT_AMOUNTS + ["ProjectStage", TICKER, "Project_Name"], ["ProjectSpending"]
    )


def shareholders_enriched(
    shareholders: DataFrame,
    projects: DataFrame,
    financials: DataFrame,
    project1: DataFrame | None = None,
    snapshot_raw: DataFrame | None = None,
) -> DataFrame:
    """Shareholder documents for tickers with a project, holder locations folded into sets.

    Uses the unfiltered snapshot. Groups whose only area is the empty string are dropped.
    The lookup and snapshot columns depend on the ticker alone, so folding the holder rows
    before the (broadcast) joins gives the same groups. The holder row id is unique, so each
    group is one holder row and the fold needs no shuffle.
    """
    project1 = project1 if project1 is not None else project_stage_name_lookup(projects)
    snapshot_raw = snapshot_raw if snapshot_raw is not None else financial_snapshot_raw(financials)
    lookup, snapshot_raw = _person_lookups(project1, snapshot_raw)
    folded = rollup_sets(
        shareholders,
        {PROJECT_AREA: PROJECT_AREA, PROJECT_COUNTRY: PROJECT_COUNTRY},
        unique_key=HOLDER_ID,
    )
    universe = _person_universe(folded, lookup)
    empty = F.array().cast("array<string>")
    universe = universe.withColumns(
        {
            PROJECT_AREA: F.coalesce(_q(PROJECT_AREA), empty),
            PROJECT_COUNTRY: F.coalesce(_q(PROJECT_COUNTRY), empty),
        }
    )
    docs = drop_blank_sets(universe, PROJECT_AREA)
    docs = _with_spending(enrich_right(snapshot_raw, docs, TICKER))
    return _ordered(
        docs,
        SNAPSHOT_AMOUNTS + ["ProjectStage", TICKER, "Project_Name"],
        [PROJECT_AREA, PROJECT_COUNTRY, "ProjectSpending"],
    )
