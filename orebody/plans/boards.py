"""Who was in office when, and which companies that ties together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orebody.operators.graph import connected_groups, damped_influence
from orebody.plans.profiles import clean_name, people_directory
from orebody.schemas import PERSON_TICKER, TICKER

# Days of the time buckets in which terms of office and raises meet.
BUCKET_DAYS = 365


def _day(time: str) -> Column:
    """Days since 1970 (UTC) of a point in time."""
    return F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")


def board_at_raise(capital_raises: DataFrame, directors: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Every capital raise with the persons in office at its company on that day, in order.

    A person is in office from the day of the appointment to that of the resignation, both included;
    without an appointment they always were, without a resignation they still are. Raises without a date
    or ticker have an empty board.

    Raises of one company and day share their board. Terms are spread over buckets of time, so a raise
    meets only the terms that reach into its bucket, and a company with many rows has many join keys.
    """
    raises = capital_raises.select("RaiseID", TICKER, "Raise_Date", _day("Raise_Date").alias("day"))
    days = raises.where(F.col(TICKER).isNotNull() & F.col("day").isNotNull()).select(TICKER, "day").distinct()
    bucket = lambda day: F.floor(day / F.lit(bucket_days))
    # Terms without an end reach over the days that have raises, not beyond.
    reach = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    none = F.array().cast("array<string>")
    if reach["first"] is None:
        return raises.select("RaiseID", TICKER, "Raise_Date", none.alias("board"))
    terms = (
        directors.select(
            F.col(PERSON_TICKER).alias(TICKER), clean_name("Contact").alias("person"),
            F.coalesce(_day("Appointed"), F.lit(reach["first"])).alias("from"), F.coalesce(_day("Resigned"), F.lit(reach["last"])).alias("to"),
        )
        .where("person is not null")
        .withColumn("begins", F.greatest("from", F.lit(reach["first"]))).withColumn("ends", F.least("to", F.lit(reach["last"])))
        .where("begins <= ends").select(TICKER, "person", "begins", "ends").distinct()
        .withColumn("bucket", F.explode(F.sequence(bucket(F.col("begins")), bucket(F.col("ends")))))
    )
    boards = (
        days.withColumn("bucket", bucket(F.col("day"))).join(terms, [TICKER, "bucket"]).where("day between begins and ends")
        .groupBy(TICKER, "day").agg(F.sort_array(F.collect_set("person")).alias("board"))
    )
    return raises.join(boards, [TICKER, "day"], "left").select("RaiseID", TICKER, "Raise_Date", F.coalesce("board", none).alias("board"))


def company_links(directors: DataFrame) -> DataFrame:
    """Companies with current directors, the group that shared directors tie them into, and their influence.

    A group is named by its smallest ticker. Influence flows along shared directors: each company's is
    split evenly over its directors and each director's evenly over their boards; 15% is spread evenly
    over all companies. All influences add up to 1.
    """
    nobody = directors.select(PERSON_TICKER, "Contact").limit(0)
    seats = people_directory(directors, nobody).select("person", F.explode("current_boards").alias(TICKER))
    groups = connected_groups(seats, TICKER, "person")
    influence = damped_influence(seats, TICKER, "person")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_companies"))
    return (
        seats.groupBy(TICKER).agg(F.count(F.lit(1)).alias("directors"))
        .join(groups.join(sizes, "group"), TICKER).join(influence, TICKER)
        .select(TICKER, "directors", F.col("group").alias("group_id"), "group_companies", "influence")
    )
