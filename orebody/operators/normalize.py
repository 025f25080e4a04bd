"""Type normalisation applied right after every table read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from orebody.operators._names import quote


def normalize_decimals(df: DataFrame, exact: bool = False) -> DataFrame:
    """Cast decimals to floating types, keeping column names and order.

    Scale-0 decimals become 32-bit ``float`` (so 16777217 becomes 16777216), every other
    decimal becomes ``double``. With ``exact=True`` the frame is returned unchanged, for
    callers that need exact decimal arithmetic. One projection, so it stays inside the scan's
    code-generated stage and does not block column pruning or filter pushdown.
    """
    if exact:
        return df
    if not any(isinstance(f.dataType, DecimalType) for f in df.schema.fields):
        return df
    exprs = []
    for field in df.schema.fields:
        name = quote(field.name)
        if isinstance(field.dataType, DecimalType):
            target = "FLOAT" if field.dataType.scale == 0 else "DOUBLE"
            exprs.append(f"CAST({name} AS {target}) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)
