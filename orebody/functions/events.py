"""Decoding event message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orebody.functions._util import as_column


def decode_payload(value: Column | str = "value") -> Column:
    """The message value (bytes) read as UTF-8 text."""
    return as_column(value).cast("string")


def parse_json(text: Column | str, schema: StructType) -> Column:
    """Parse JSON text against a fixed schema.

    Field names are case-sensitive; a mistyped field becomes null; a message that is not a
    JSON object becomes a struct of nulls rather than failing the batch.
    """
    return F.from_json(as_column(text), schema, {"mode": "PERMISSIVE"})


# Spark's JSON reader is lenient by default; these options hold it to the standard.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """True when the text is one valid JSON object; false for anything else and null.

    The key listing only looks at the start of a text. Two strict parses settle the rest: as the
    single item of a list, so that a second value after the object shows, and as a field of an
    object, so that text after it makes the whole invalid.
    """
    raw = as_column(text)
    items = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>", _STRICT)
    field = F.from_json(F.concat(F.lit('{"v":'), raw, F.lit("}")), "v string", _STRICT)
    valid = F.json_object_keys(raw).isNotNull() & (F.size(items) == 1) & field["v"].isNotNull()
    return F.coalesce(valid, F.lit(False))
