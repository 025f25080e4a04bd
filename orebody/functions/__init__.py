"""Column expressions used by the jobs. All are built-in Spark expressions (no Python UDFs)."""
from orebody.functions.events import decode_payload, is_json_object, parse_json
from orebody.functions.lists import (
    COMMODITY_DELIMITER,
    LOCATION_DELIMITER,
    STRIP_PATTERN,
    split_commodities,
    split_commodities_clean,
    split_locations,
)
from orebody.functions.periods import contains_any, is_quarterly

__all__ = [
    "COMMODITY_DELIMITER",
    "LOCATION_DELIMITER",
    "STRIP_PATTERN",
    "contains_any",
    "decode_payload",
    "is_json_object",
    "is_quarterly",
    "parse_json",
    "split_commodities",
    "split_commodities_clean",
    "split_locations",
]
