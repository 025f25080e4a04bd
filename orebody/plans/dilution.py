"""Capital raises against the company's size on the day of the raise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orebody.schemas import MARKET_ID, TICKER

_RAISE = ["RaiseID", TICKER, "Raise_Date", "Amount", "Shares_Issued"]


def _ratio(part: str, whole: Column) -> Column:
    return F.when(whole != 0, F.col(part).cast("double") / whole.cast("double"))


def capital_raise_dilution(capital_raises: DataFrame, market_data: DataFrame) -> DataFrame:
    """Every raise as a fraction of the market cap and of the shares on issue known when it happened.

    A raise meets the last market row of its ticker that has a cap and was edited no later than the
    raise; later rows never change it. Raises without a ticker, a date or such a row keep nulls.

    Raises and market rows are put in order of time within a ticker's month, and each month starts
    from the last row of the months before. A ticker with very many rows thus spreads over many tasks.
    """
    raises = capital_raises.select(*_RAISE)
    dated = F.col(TICKER).isNotNull() & F.col("Raise_Date").isNotNull()
    # Compared by its first two fields: the edit time, then the row id.
    cap = F.struct(F.col("EditDate").alias("date"), F.col(MARKET_ID).alias("id"), "MarketCap", "SharesOnIssue")
    known = market_data.where(f"{TICKER} is not null and MarketCap is not null and EditDate is not null").select(
        TICKER, F.col("EditDate").alias("at"), cap.alias("cap")
    )
    asked = raises.where(dated).select(TICKER, F.col("Raise_Date").alias("at"), F.struct(*_RAISE).alias("raise"))
    rows = known.unionByName(asked, allowMissingColumns=True).withColumn("month", F.trunc("at", "month"))
    months = rows.groupBy(TICKER, "month").agg(F.max("cap").alias("cap"), F.count("raise").alias("raises"))
    before = Window.partitionBy(TICKER).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        months.withColumn("cap", F.max("cap").over(before)).where("raises > 0 and cap is not null")
        .select(TICKER, F.col("month").cast("timestamp").alias("at"), "cap", "month")
    )
    # Rows of the same instant count as known, whatever their order.
    upto = Window.partitionBy(TICKER, "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = (
        rows.unionByName(carried, allowMissingColumns=True).withColumn("cap", F.max("cap").over(upto))
        .where("raise is not null").select("raise.*", "cap")
    )
    return met.unionByName(raises.where(~dated), allowMissingColumns=True).select(
        "RaiseID", TICKER, "Raise_Date", F.col("Amount").cast("double").alias("Amount"),
        F.col("cap.date").alias("CapDate"), F.col("cap.MarketCap").cast("double").alias("MarketCap"),
        _ratio("Amount", F.col("cap.MarketCap")).alias("CapShare"),
        _ratio("Shares_Issued", F.col("cap.SharesOnIssue")).alias("Dilution"),
    )
