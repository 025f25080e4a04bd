"""Table operators parameterised by column names."""

from orebody.operators.amounts import absolute_amounts
from orebody.operators.columns import fill_numeric
from orebody.operators.dedup import (
    approx_count_distinct_rows,
    count_distinct_rows,
    dedupe_by_key,
    distinct_rows,
    first_per_key,
)
from orebody.operators.filters import drop_blank_sets, drop_incomplete, in_periods, quarterly_only
from orebody.operators.joins import (
    check_no_clash,
    enrich_left,
    enrich_right,
    expand_universe,
    join_counted,
    join_periods,
    sized_broadcast,
    sized_broadcasts,
    universe_right,
)
from orebody.operators.normalize import normalize_decimals
from orebody.operators.rollup import rollup_project_locations, rollup_report_locations, rollup_sets
from orebody.operators.sort import preview, sort_by_ticker
from orebody.operators.structs import flatten_struct

__all__ = [
    "absolute_amounts",
    "approx_count_distinct_rows",
    "check_no_clash",
    "count_distinct_rows",
    "dedupe_by_key",
    "distinct_rows",
    "drop_blank_sets",
    "drop_incomplete",
    "enrich_left",
    "enrich_right",
    "expand_universe",
    "fill_numeric",
    "first_per_key",
    "flatten_struct",
    "in_periods",
    "join_counted",
    "join_periods",
    "normalize_decimals",
    "preview",
    "quarterly_only",
    "rollup_project_locations",
    "rollup_report_locations",
    "rollup_sets",
    "sized_broadcast",
    "sized_broadcasts",
    "sort_by_ticker",
    "universe_right",
]
