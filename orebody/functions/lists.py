"""Splitting free-typed delimited lists into arrays.

Location and commodity lists are typed by hand, separated by ``;``, ``,``, ``, `` or `` ,``.
The search documents split them with two different rules, kept exactly as documents have
always shown them:

- locations are cut at ``;`` and at a space followed by a comma, so ``"WA, NT"`` stays whole;
- commodities are cut at ``;`` and at a comma plus at most one following space.

Both keep empty pieces and map a null list to ``["None"]``. The clean commodity form strips
white space from both ends of the whole text first, drops empty pieces and keeps null as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orebody.functions._util import as_column

# Location separators: ';' or a space immediately followed by a comma.
LOCATION_DELIMITER = " ,|;"
# Commodity separators: ';' or a comma with one optional following space.
COMMODITY_DELIMITER = ", ?|;"
# Leading or trailing white space of a whole text: Unicode white space plus the
# information separators \x1c-\x1f (Java regex; \z is the very end of the input).
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# The item a missing list becomes in the split documents.
NULL_TOKEN = "None"


def split_locations(c: Column | str, null_token: str = NULL_TOKEN) -> Column:
    """Split a location list at ';' and ' ,'; keeps empty items; null gives [null_token]."""
    return F.split(F.coalesce(as_column(c), F.lit(null_token)), LOCATION_DELIMITER, -1)


def split_commodities(c: Column | str, null_token: str = NULL_TOKEN) -> Column:
    """Split a commodity list at ';' and ',' plus one optional space; keeps empty items."""
    return F.split(F.coalesce(as_column(c), F.lit(null_token)), COMMODITY_DELIMITER, -1)


def split_commodities_clean(c: Column | str) -> Column:
    """Strip the whole text, split it as commodities and drop empty items; null stays null.

    Items themselves are neither trimmed nor de-duplicated.
    """
    text = as_column(c)
    stripped = F.regexp_replace(text, STRIP_PATTERN, "")
    return F.when(text.isNotNull(), F.array_remove(F.split(stripped, COMMODITY_DELIMITER, -1), ""))
