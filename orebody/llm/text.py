"""Word rules shared by the text operators.

A word is a run of characters other than the ASCII white space space, tab, line feed,
vertical tab, form feed and carriage return. ``bytes.split()`` follows exactly that rule on
UTF-8 text, so Python helpers take a text as bytes; built-in functions use ``WORD_PATTERN``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_SPACES = " \t\n\x0b\x0c\r"


def utf8(column: str | Column) -> Column:
    """A text column as UTF-8 bytes."""
    return (F.col(f"`{column}`") if isinstance(column, str) else column).cast("binary")


def word_count(column: str | Column) -> Column:
    """Number of words of a text (0 for null)."""
    text = F.col(f"`{column}`") if isinstance(column, str) else column
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def free_name(taken: DataFrame | list[str], base: str) -> str:
    """``base``, or ``base`` with underscores appended until no column of ``taken`` has the name."""
    names = {c.lower() for c in (taken.columns if isinstance(taken, DataFrame) else taken)}
    while base.lower() in names:
        base += "_"
    return base


def drop_names(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns an operator is about to write (its results win a name clash)."""
    gone = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def fold(column: str | Column, parts: int) -> Column:
    """Fold of a row: CRC-32 of the id as text, modulo ``parts`` (null for a null id)."""
    key = F.col(f"`{column}`") if isinstance(column, str) else column
    return F.crc32(key.cast("string").cast("binary")) % F.lit(parts)
