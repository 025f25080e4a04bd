"""Every dataset the library produces, as a function of ``(spark, base)``.

``base`` is the folder holding the source tables as ``<name>.parquet``. Each function reads
what it needs (decimals normalised), builds its plan and returns a DataFrame. Functions that join
lookups compute and measure those when called; the rest of the plan is lazy. Publishing runs (``daily_load``, ``enriched_refresh``, ``publish_fanout``) write to
file-format indices under the session's shared work folder and return what they published.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orebody.functions.amounts import project_spending, project_spending_abs
from orebody.functions.lists import split_commodities, split_commodities_clean, split_locations
from orebody.operators.amounts import absolute_amounts
from orebody.operators.columns import fill_numeric
from orebody.operators.dedup import distinct_rows
from orebody.operators.filters import drop_blank_sets, drop_incomplete, in_periods, quarterly_only
from orebody.operators.normalize import normalize_decimals
from orebody.operators.rollup import rollup_project_locations, rollup_report_locations
from orebody.operators.sort import sort_by_ticker
from orebody.plans import (
    boards, cash, checks, daily, dilution, enriched, lookups, matching, profiles, refresh, snapshot, spending,
)
from orebody.schemas import DASHBOARD_PERIODS, PROJECT_AREA
from orebody.session import shared_work_dir
from orebody.sources.search import PEOPLE_TARGETS, PROFILE_TARGETS, SearchSink, index_overwrite, published_counts
from orebody.sources.tables import Tables, read_raw, table_path
from orebody.streaming import activity, activity_stream, events, meetings, sessions


# Log files that one micro-batch of the replayed ingestion takes, in bytes.
INGEST_BATCH_BYTES = 4 * 1024**3


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _file_sink(spark: SparkSession) -> SearchSink:
    root = os.path.join(shared_work_dir(spark), "published", uuid.uuid4().hex)
    return SearchSink(format="parquet", base_path=root)


def _published(spark: SparkSession, target: str, documents: DataFrame) -> DataFrame:
    """The documents as read back from the target they replace."""
    return spark.read.schema(documents.schema).parquet(index_overwrite(documents, target, _file_sink(spark)))


# Column functions over whole tables.


def market_location_split(spark: SparkSession, base: str) -> DataFrame:
    """MarketDataID with ProjectArea and ProjectCountry split as location lists."""
    md = _t(spark, base).market_data
    return md.select(
        "MarketDataID",
        split_locations("ProjectArea").alias("ProjectArea"),
        split_locations("ProjectCountry").alias("ProjectCountry"),
    )


def market_commodity_split(spark: SparkSession, base: str) -> DataFrame:
    """MarketDataID with Priority_Commodities split as a commodity list."""
    md = _t(spark, base).market_data
    return md.select("MarketDataID", split_commodities("Priority_Commodities").alias("Priority_Commodities"))


def project_commodity_split_clean(spark: SparkSession, base: str) -> DataFrame:
    """ProjectsID, CommoditiesID with Priority_Commodities stripped, split and cleaned."""
    p = _t(spark, base).projects
    return p.select(
        "ProjectsID",
        "CommoditiesID",
        split_commodities_clean("Priority_Commodities").alias("Priority_Commodities"),
    )


def report_spending(spark: SparkSession, base: str) -> DataFrame:
    """FinancialsID with signed ProjectSpending and its magnitude ProjectSpendingAbs."""
    f = _t(spark, base).financials
    return f.select(
        "FinancialsID",
        project_spending().alias("ProjectSpending"),
        project_spending_abs().alias("ProjectSpendingAbs"),
    )


def absolute_financials(spark: SparkSession, base: str) -> DataFrame:
    """All report rows with the fourteen cash-flow and forecast amounts as magnitudes."""
    return absolute_amounts(_t(spark, base).financials)


def market_sorted_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    """Market rows ordered by ticker, nulls first (by row id within a ticker)."""
    return sort_by_ticker(_t(spark, base).market_data, then=["MarketDataID"])


def market_zero_filled(spark: SparkSession, base: str) -> DataFrame:
    """Market rows with numeric nulls shown as zero (previews only)."""
    return fill_numeric(_t(spark, base).market_data, 0)


# Reconciliation and quality reports.


def director_contact_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct director contact names (exact; null counts once): the daily director row count."""
    return checks.director_contact_count(_t(spark, base).directors)


def holder_contact_count_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct non-null shareholder contacts (HyperLogLog++, within a few percent)."""
    return checks.holder_contact_count_approx(_t(spark, base).shareholders)


def raises_without_project(spark: SparkSession, base: str) -> DataFrame:
    """Capital raises left out of the enriched raise documents: null ticker or a ticker with no project."""
    t = _t(spark, base)
    return checks.raises_without_project(t.capital_raises, t.projects)


def market_rows_without_company(spark: SparkSession, base: str) -> DataFrame:
    """Market rows left out of the enriched market documents: null ticker or no company with that ticker."""
    t = _t(spark, base)
    return checks.market_rows_without_company(t.market_data, t.companies)


def duplicate_company_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Tickers on two or more company rows, with the row count and the company id the lookup keeps."""
    return checks.duplicate_company_tickers(_t(spark, base).companies)


def non_quarterly_periods(spark: SparkSession, base: str) -> DataFrame:
    """Period labels (null included) that the quarterly jobs leave out, with their row counts."""
    return checks.non_quarterly_periods(_t(spark, base).financials)


def start_cap_distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct opening-cap records (ticker and 32-bit cap), ignoring the row id."""
    return checks.start_cap_distinct_count(_t(spark, base).start_caps)


def start_cap_distinct_count_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct opening-cap records, for very large inputs."""
    return checks.start_cap_distinct_count_approx(_t(spark, base).start_caps)


def financials_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Report rows with reloaded copies (equal apart from the id) collapsed onto the smallest id."""
    # Rows are compared as stored; casting first would merge amounts that differ slightly.
    return normalize_decimals(checks.financials_deduplicated(read_raw(spark, base, "financials")))


# Daily documents.


def market_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily market documents: every market row with its location and commodity lists split."""
    return daily.market_daily(_t(spark, base).market_data)


def projects_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily project documents: every project row with its commodity list split."""
    return daily.projects_daily(_t(spark, base).projects)


def capital_raises_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily capital raise documents: every raise with decimals normalised."""
    return daily.capital_raises_daily(_t(spark, base).capital_raises)


def directors_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily director documents: one row per distinct contact name, the smallest director id."""
    return daily.directors_daily(_t(spark, base).directors)


def shareholders_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily shareholder documents: one row per distinct contact name, the smallest holder id."""
    return daily.shareholders_daily(_t(spark, base).shareholders)


def directors_by_contact(spark: SparkSession, base: str) -> DataFrame:
    """Directors de-duplicated by contact, ticker renamed ASX."""
    return daily.directors_by_contact(_t(spark, base).directors)


def shareholders_by_contact(spark: SparkSession, base: str) -> DataFrame:
    """Shareholders de-duplicated by contact, ticker renamed ASX."""
    return daily.shareholders_by_contact(_t(spark, base).shareholders)


def financials_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily financial documents: every report row, signs kept, with the ticker's opening market cap."""
    t = _t(spark, base)
    return daily.financials_daily(t.financials, t.start_caps)


def market_with_project(spark: SparkSession, base: str) -> DataFrame:
    """Every market row with its ticker's first project state and stage, lists split."""
    t = _t(spark, base)
    return daily.market_with_project(t.market_data, t.projects)


def projects_with_cap(spark: SparkSession, base: str) -> DataFrame:
    """Every project row with its ticker's first market cap, commodities split, ticker renamed ASX."""
    t = _t(spark, base)
    return daily.projects_with_cap(t.projects, t.market_data)


def market_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first twenty market rows with project state and stage by ticker, numeric gaps shown as zero."""
    t = _t(spark, base)
    return daily.market_preview(t.market_data, t.projects)


# Enriched documents.


def market_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Market search documents: each listed company's market rows with first project, ERP and snapshot."""
    t = _t(spark, base)
    return enriched.market_enriched(t.companies, t.market_data, t.projects, t.financials)


def projects_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Project search documents: each listed company's project rows with cap, ERP and snapshot."""
    t = _t(spark, base)
    return enriched.projects_enriched(t.companies, t.projects, t.market_data, t.financials)


def company_projects(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard rows: company projects with folded locations and their 2023Q1/2022Q4 figures."""
    t = _t(spark, base)
    return enriched.company_projects(t.companies, t.projects, t.market_data, t.financials)


def financials_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly report documents of tickers with a known cap, locations folded, spending as magnitudes."""
    t = _t(spark, base)
    return enriched.financials_enriched(t.financials, t.market_data)


def capital_raises_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Capital raise documents for tickers with a project, with project state, stage and snapshot."""
    t = _t(spark, base)
    return enriched.capital_raises_enriched(t.capital_raises, t.projects, t.financials)


def directors_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Director documents for tickers with a project, with project stage, name and snapshot."""
    t = _t(spark, base)
    return enriched.directors_enriched(t.directors, t.projects, t.financials)


def shareholders_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Shareholder documents for tickers with a project, holder locations folded, raw snapshot."""
    t = _t(spark, base)
    return enriched.shareholders_enriched(t.shareholders, t.projects, t.financials)


def company_market_universe(spark: SparkSession, base: str) -> DataFrame:
    """Every listed ticker with each of its market rows, or one empty row when it has none."""
    t = _t(spark, base)
    return enriched.company_market_universe(t.companies, t.market_data)


def known_cap_quarterly_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every ticker with a known cap and each of its quarterly report rows, or one placeholder row."""
    t = _t(spark, base)
    return enriched.known_cap_quarterly_reports(t.market_data, t.financials)


def project_report_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every (project row, report row) pair of a ticker in the quarters 2023Q1 and 2022Q4."""
    t = _t(spark, base)
    return enriched.project_report_pairs(t.projects, t.financials)


# Lookups and snapshots.


def project_state_stage_name_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One project row per ticker: state, stage and name (smallest project id first)."""
    return lookups.project_state_stage_name_lookup(_t(spark, base).projects)


def project_state_stage_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One project row per ticker: state and stage (smallest project id first)."""
    return lookups.project_state_stage_lookup(_t(spark, base).projects)


def project_stage_name_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One project row per ticker: stage and name (smallest project id first)."""
    return lookups.project_stage_name_lookup(_t(spark, base).projects)


def company_erp_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One company row per ticker: its ERP class; the universe of listed tickers."""
    return lookups.company_erp_lookup(_t(spark, base).companies)


def market_cap_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One market cap per ticker from its first market row (the cap may be null)."""
    return lookups.market_cap_lookup(_t(spark, base).market_data)


def known_market_cap_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One market cap per ticker from its first market row that has a cap."""
    return lookups.known_market_cap_lookup(_t(spark, base).market_data)


def start_cap_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One opening market cap per ticker from its first start-cap row that has a cap."""
    return lookups.start_cap_lookup(_t(spark, base).start_caps)


def financial_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One snapshot per ticker: figures of its first quarterly report that is not blank-only."""
    return snapshot.financial_snapshot(_t(spark, base).financials)


def financial_snapshot_raw(spark: SparkSession, base: str) -> DataFrame:
    """One snapshot per ticker: figures of its first quarterly report row."""
    return snapshot.financial_snapshot_raw(_t(spark, base).financials)


# Normalised reads, filters, roll-ups and de-duplication.


def complete_market_caps(spark: SparkSession, base: str) -> DataFrame:
    """Market rows with both a ticker and a market cap."""
    return drop_incomplete(_t(spark, base).market_data, ["ASX", "MarketCap"])


def financials_normalized(spark: SparkSession, base: str) -> DataFrame:
    """The financial reports read whole, decimals cast to floating types."""
    return _t(spark, base).financials


def projects_normalized(spark: SparkSession, base: str) -> DataFrame:
    """The project rows read whole, decimals cast to floating types."""
    return _t(spark, base).projects


def start_caps_normalized(spark: SparkSession, base: str) -> DataFrame:
    """The opening market caps read whole, the scale-0 cap cast to 32-bit float."""
    return _t(spark, base).start_caps


def quarterly_financials(spark: SparkSession, base: str) -> DataFrame:
    """Report rows whose period label names a quarter."""
    return quarterly_only(_t(spark, base).financials)


def selected_period_financials(spark: SparkSession, base: str) -> DataFrame:
    """Report rows of the quarters 2023Q1 and 2022Q4."""
    return in_periods(_t(spark, base).financials, DASHBOARD_PERIODS)


def financial_location_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly reports with their location rows folded into sorted sets."""
    return rollup_report_locations(quarterly_only(_t(spark, base).financials))


def financial_location_rollup_nonblank(spark: SparkSession, base: str) -> DataFrame:
    """The quarterly location roll-up without reports whose only area is empty."""
    return drop_blank_sets(financial_location_rollup(spark, base), PROJECT_AREA)


def project_location_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Project records with their location rows folded into sorted sets."""
    return rollup_project_locations(_t(spark, base).projects)


def distinct_projects(spark: SparkSession, base: str) -> DataFrame:
    """Project rows with exact repeats removed."""
    # Rows are compared as stored; casting first would merge amounts that differ slightly.
    return normalize_decimals(distinct_rows(read_raw(spark, base, "projects")))


# Events.


def event_decode_failures(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined messages of the subscribed topics: values that are not JSON objects.

    They are written to a table of their own, which is returned.
    """
    return _published(spark, "event_decode_failures", events.decode_failures(_stored_log(spark, base)))


def event_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per subscribed topic: message count and undecodable count."""
    return events.topic_counts(events.subscribed(read_raw(spark, base, "event_messages")))


def decoded_events(spark: SparkSession, base: str) -> DataFrame:
    """Flat event rows (log position plus the 62 fields) of the subscribed topics' objects."""
    return events.decode_events(events.subscribed(read_raw(spark, base, "event_messages")))


def _log_stream(spark: SparkSession, base: str) -> DataFrame:
    """The stored message log as a file stream."""
    log_schema = read_raw(spark, base, "event_messages").schema
    log_path = table_path(base, "event_messages")
    if os.path.isfile(log_path):
        # A single local file: stream its folder, filtered to that file.
        return events.log_file_stream(
            spark, base, log_schema, name_glob=os.path.basename(log_path), max_bytes_per_trigger=INGEST_BATCH_BYTES
        )
    # A folder of log files, the usual layout at scale.
    return events.log_file_stream(spark, log_path, log_schema, max_bytes_per_trigger=INGEST_BATCH_BYTES)


def event_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Replay the stored message log through the streaming ingestion; return the appended rows.

    The log file is read as a file stream; each micro-batch is decoded, its events appended to
    an events folder and its undecodable messages to a quarantine folder (one folder per batch
    id, so a replayed batch replaces itself). The run uses a checkpoint and an available-now
    trigger, under the session's shared work folder.
    """
    run = os.path.join(shared_work_dir(spark), "event_ingest", uuid.uuid4().hex)
    stream = _log_stream(spark, base)
    sink = events.quarantining_sink(
        events.batch_folder_sink(os.path.join(run, "events")),
        events.batch_folder_sink(os.path.join(run, "quarantine")),
    )
    query = events.event_ingest(
        stream, sink, os.path.join(run, "checkpoint"), trigger={"availableNow": True}, decode=False
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(run, "events")).drop("batch")


def _stored_log(spark: SparkSession, base: str) -> DataFrame:
    """Messages of the subscribed topics."""
    return events.subscribed(read_raw(spark, base, "event_messages"))


def events_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Decoded events with redeliveries kept once: an exactly-once view of the ingested events."""
    return activity.events_deduplicated(_stored_log(spark, base))


def event_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """How many events are logged an hour or more after their creation, and how late, per topic."""
    return activity.late_arrivals(_stored_log(spark, base))


def event_activity_hourly(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Events and active clients per topic and hour of creation, counted from the log as a stream.

    With ``state`` (a folder) the count goes on from where it stopped and reads new log files only;
    without it, a count starts anew in the shared work folder.
    """
    state = state or os.path.join(shared_work_dir(spark), "event_activity", uuid.uuid4().hex)
    activity_stream.count_hourly(_log_stream(spark, base), state, trigger={"availableNow": True}).awaitTermination()
    return activity_stream.hourly_counts(spark, state)


def meeting_state(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The current state of every meeting, from the log read as a stream.

    With ``state`` (a folder) an earlier run is taken up again; without it, a new one starts in the
    shared work folder.
    """
    state = state or os.path.join(shared_work_dir(spark), "meetings", uuid.uuid4().hex)
    meetings.follow_meetings(_log_stream(spark, base), state, trigger={"availableNow": True}).awaitTermination()
    return meetings.meeting_state(spark, state)


def client_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of each client's events without a silence of more than four hours."""
    return sessions.client_sessions(_stored_log(spark, base))


def event_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Map cells with at least as many events in and around them as around any neighbour."""
    return sessions.event_hotspots(_stored_log(spark, base))


# Cash and spending.


def company_cash_history(spark: SparkSession, base: str) -> DataFrame:
    """Each company's cash, spending and quarters funded by quarter."""
    return cash.company_cash_history(_t(spark, base).financials)


def commodity_spending(spark: SparkSession, base: str) -> DataFrame:
    """Project spending of the reporting companies by commodity and quarter."""
    return cash.commodity_spending(_t(spark, base).financials)


def spending_cube(spark: SparkSession, base: str) -> DataFrame:
    """Reporting companies and spending by quarter, country and commodity, with every subtotal."""
    return spending.spending_cube(_t(spark, base).financials)


def peer_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Where each company's cash and spending stand among its class in the same quarter."""
    t = _t(spark, base)
    return spending.peer_percentiles(t.companies, t.financials)


def funding_watch(spark: SparkSession, base: str) -> DataFrame:
    """Companies whose cash and later raises last less than two quarters."""
    t = _t(spark, base)
    return spending.funding_watch(t.financials, t.capital_raises)


# Raises, people and companies.


def capital_raise_dilution(spark: SparkSession, base: str) -> DataFrame:
    """Every capital raise as a fraction of the company's market cap and shares on the day of the raise."""
    return dilution.capital_raise_dilution(*(read_raw(spark, base, t) for t in ("capital_raises", "market_data")))


def people_directory(spark: SparkSession, base: str) -> DataFrame:
    """Every person or entity with the boards they sit on and the companies they hold shares in, as published."""
    t = _t(spark, base)
    return _published(spark, PEOPLE_TARGETS[0], profiles.people_directory(t.directors, t.shareholders))


def company_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every listed company's class, latest figures, projects, commodities, board and capital raised, as published."""
    return _published(spark, PROFILE_TARGETS[0], refresh.company_profile(_t(spark, base)))


def board_at_raise(spark: SparkSession, base: str) -> DataFrame:
    """Every capital raise with the persons in office at its company on that day."""
    t = _t(spark, base)
    return boards.board_at_raise(t.capital_raises, t.directors)


def company_links(spark: SparkSession, base: str) -> DataFrame:
    """Companies tied together by shared directors, their group and their influence in it."""
    return boards.company_links(_t(spark, base).directors)


def holder_overlap(spark: SparkSession, base: str) -> DataFrame:
    """The companies whose shareholder lists are most like each company's own."""
    return matching.holder_overlap(_t(spark, base).shareholders)


def ticker_repairs(spark: SparkSession, base: str) -> DataFrame:
    """Tickers of any table that match no listed company, with the ticker probably meant."""
    tables = {name: read_raw(spark, base, name) for name in matching.TICKER_COLUMNS}
    return matching.ticker_repairs(read_raw(spark, base, "companies"), tables)


# Publishing runs.


def daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily reload into file indices; returns (job, target, rows) read back."""
    sink = _file_sink(spark)
    return published_counts(spark, sink, refresh.daily_load(_t(spark, base), sink))


def enriched_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the enriched refresh into file indices; returns (job, target, rows) read back."""
    sink = _file_sink(spark)
    return published_counts(spark, sink, refresh.enriched_refresh(_t(spark, base), sink))


def publish_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Publish the market documents to the five market indices; returns what was written."""
    sink = _file_sink(spark)
    return published_counts(spark, sink, refresh.publish_fanout(_t(spark, base), sink))
