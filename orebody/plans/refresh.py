"""Publishing runs: the daily reload and the enriched refresh.

A run computes each subject's dataset and replaces the contents of that subject's indices.
The enriched refresh builds the lookups and snapshots once (they are one row per ticker),
checks their sizes once and shares them across the seven jobs, instead of recomputing them per
job and per index.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orebody.operators.joins import sized_broadcasts
from orebody.plans import daily, enriched, profiles
from orebody.plans.lookups import (
    company_erp_lookup,
    known_market_cap_lookup,
    market_cap_lookup,
    project_stage_name_lookup,
    project_state_stage_lookup,
    project_state_stage_name_lookup,
)
from orebody.plans.snapshot import financial_snapshot, financial_snapshot_raw, report_groups
from orebody.schemas import DIRECTOR_ID, FINANCIALS_ID, HOLDER_ID, MARKET_ID, PROJECT_ID, RAISE_ID
from orebody.sources.changes import DocumentStore
from orebody.sources.search import (
    DASHBOARD_TARGETS,
    DIRECTOR_TARGETS,
    FINANCIAL_SINK_OPTIONS,
    FINANCIAL_TARGETS,
    FINANCIAL_TEST_TARGETS,
    MARKET_TARGETS,
    PEOPLE_TARGETS,
    PROFILE_TARGETS,
    PROJECT_TARGETS,
    RAISE_TARGETS,
    SHAREHOLDER_TARGETS,
    SHAREHOLDER_TEST_TARGETS,
    SearchSink,
    index_fanout,
)
from orebody.session import stage
from orebody.sources.tables import Tables

Published = list[tuple[str, str]]


def publish(
    name: str,
    build: Callable[[], DataFrame],
    targets: list[str],
    sink: SearchSink,
    extra: dict[str, str] | None = None,
    reread: bool = False,
) -> Published:
    """Build one dataset and write it to all its targets. Returns ``(name, index)`` pairs.

    ``reread`` suits datasets that only map their source's rows: each target reads the source
    again, which costs less than staging a copy.
    """
    index_fanout(build(), targets, sink, extra, reread=reread)
    return [(name, t) for t in targets]


def daily_load(tables: Tables, sink: SearchSink) -> Published:
    """The daily full reload: market, projects, raises, directors, financials, shareholders.

    Each job overwrites its targets; the financial and shareholder documents also go to their
    test copies.
    """
    done: Published = []
    done += publish("market_daily", lambda: daily.market_daily(tables.market_data), MARKET_TARGETS, sink, reread=True)
    done += publish(
        "projects_daily", lambda: daily.projects_daily(tables.projects), PROJECT_TARGETS, sink, reread=True
    )
    done += publish(
        "capital_raises_daily", lambda: daily.capital_raises_daily(tables.capital_raises), RAISE_TARGETS, sink,
        reread=True,
    )
    done += publish("directors_daily", lambda: daily.directors_daily(tables.directors), DIRECTOR_TARGETS, sink)
    done += publish(
        "financials_daily",
        lambda: daily.financials_daily(tables.financials, tables.start_caps),
        FINANCIAL_TARGETS + FINANCIAL_TEST_TARGETS,
        sink,
    )
    done += publish(
        "shareholders_daily",
        lambda: daily.shareholders_daily(tables.shareholders),
        SHAREHOLDER_TARGETS + SHAREHOLDER_TEST_TARGETS,
        sink,
    )
    return done


# Key and documents of every daily dataset.
DAILY_DOCUMENTS: dict[str, tuple[str, Callable[[Tables], DataFrame]]] = {
    "market_daily": (MARKET_ID, lambda t: daily.market_daily(t.market_data)),
    "projects_daily": (PROJECT_ID, lambda t: daily.projects_daily(t.projects)),
    "capital_raises_daily": (RAISE_ID, lambda t: daily.capital_raises_daily(t.capital_raises)),
    "directors_daily": (DIRECTOR_ID, lambda t: daily.directors_daily(t.directors)),
    "financials_daily": (FINANCIALS_ID, lambda t: daily.financials_daily(t.financials, t.start_caps)),
    "shareholders_daily": (HOLDER_ID, lambda t: daily.shareholders_daily(t.shareholders)),
}


def daily_stores(spark: SparkSession, root: str) -> dict[str, DocumentStore]:
    """The store of every daily dataset under ``root``."""
    return {name: DocumentStore(spark, f"{root}/{name}", key) for name, (key, _) in DAILY_DOCUMENTS.items()}


def first_publication(tables: Tables, root: str) -> None:
    """Publish all daily documents under ``root``, which must not hold any yet."""
    for name, store in daily_stores(tables.spark, root).items():
        store.create(DAILY_DOCUMENTS[name][1](tables))


def publish_changes(tables: Tables, root: str) -> DataFrame:
    """Bring the daily documents under ``root`` up to date; returns ``dataset``, ``id``, ``change`` of each.

    Only documents that were added, changed or removed since the last publication are written or
    removed. Afterwards every store reads like a full reload.
    """
    done = [
        store.update(DAILY_DOCUMENTS[name][1](tables)).select(F.lit(name).alias("dataset"), "id", "change")
        for name, store in daily_stores(tables.spark, root).items()
    ]
    return reduce(DataFrame.unionByName, done)


def enriched_refresh(tables: Tables, sink: SearchSink) -> Published:
    """All seven enriched jobs in one run, sharing lookups and snapshots, each published."""
    companies, market_data = tables.companies, tables.market_data
    projects, financials = tables.projects, tables.financials
    # The quarterly report groups feed both the snapshot and the financial documents.
    groups = stage(report_groups(financials), sink.reliable_staging)
    shared = {
        "company1": company_erp_lookup(companies),
        "state_stage_name": project_state_stage_name_lookup(projects),
        "state_stage": project_state_stage_lookup(projects),
        "stage_name": project_stage_name_lookup(projects),
        "cap1": market_cap_lookup(market_data),
        "known_caps": known_market_cap_lookup(market_data),
        "snapshot": financial_snapshot(financials, groups=groups),
        "snapshot_raw": financial_snapshot_raw(financials),
    }
    shared = dict(zip(shared, sized_broadcasts(list(shared.values()))))
    try:
        done: Published = []
        done += publish(
            "market_enriched",
            lambda: enriched.market_enriched(
                companies, market_data, projects, financials,
                company1=shared["company1"], project1=shared["state_stage_name"],
                snapshot=shared["snapshot"],
            ),
            MARKET_TARGETS,
            sink,
        )
        done += publish(
            "projects_enriched",
            lambda: enriched.projects_enriched(
                companies, projects, market_data, financials,
                company1=shared["company1"], cap1=shared["cap1"], snapshot=shared["snapshot"],
            ),
            PROJECT_TARGETS,
            sink,
        )
        done += publish(
            "company_projects",
            lambda: enriched.company_projects(
                companies, projects, market_data, financials,
                company1=shared["company1"], cap1=shared["cap1"],
            ),
            DASHBOARD_TARGETS,
            sink,
        )
        done += publish(
            "financials_enriched",
            lambda: enriched.financials_enriched(
                financials, market_data, caps=shared["known_caps"], groups=groups
            ),
            FINANCIAL_TARGETS,
            sink,
            FINANCIAL_SINK_OPTIONS,
        )
        done += publish(
            "capital_raises_enriched",
            lambda: enriched.capital_raises_enriched(
                tables.capital_raises, projects, financials,
                project1=shared["state_stage"], snapshot=shared["snapshot"],
            ),
            RAISE_TARGETS,
            sink,
        )
        done += publish(
            "directors_enriched",
            lambda: enriched.directors_enriched(
                tables.directors, projects, financials,
                project1=shared["stage_name"], snapshot=shared["snapshot"],
            ),
            DIRECTOR_TARGETS,
            sink,
        )
        done += publish(
            "shareholders_enriched",
            lambda: enriched.shareholders_enriched(
                tables.shareholders, projects, financials,
                project1=shared["stage_name"], snapshot_raw=shared["snapshot_raw"],
            ),
            SHAREHOLDER_TARGETS,
            sink,
        )
        return done
    finally:
        groups.unpersist()


def publish_fanout(tables: Tables, sink: SearchSink) -> Published:
    """Publish the daily market documents to every market index in turn."""
    return publish("market_daily", lambda: daily.market_daily(tables.market_data), MARKET_TARGETS, sink, reread=True)


def company_profile(tables: Tables) -> DataFrame:
    """The company profiles of a set of tables."""
    return profiles.company_profile(
        tables.companies, tables.market_data, tables.financials, tables.projects, tables.capital_raises, tables.directors
    )


def profile_refresh(tables: Tables, sink: SearchSink) -> Published:
    """Replace the people directory and the company profiles."""
    people = publish(
        "people_directory", lambda: profiles.people_directory(tables.directors, tables.shareholders), PEOPLE_TARGETS, sink
    )
    return people + publish("company_profile", lambda: company_profile(tables), PROFILE_TARGETS, sink)
