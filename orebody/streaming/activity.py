"""Reports on decoded events: redeliveries removed, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orebody.functions.events import decode_payload, is_json_object
from orebody.operators.dedup import dedupe_by_key
from orebody.streaming.events import decode_events

# Seconds after which an event counts as late.
LATE_AFTER = 3600
_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"


def creation_time(text: Column) -> Column:
    """A time written like 2024-11-06T04:10:24.719Z; null for anything else."""
    return F.when(text.rlike(_TIME), F.try_to_timestamp(text))


def first_deliveries(log: DataFrame) -> DataFrame:
    """The messages of a log without redeliveries.

    A redelivery repeats topic, key and value; null keys equal each other. The message logged first
    stays: by log time, then partition and offset, since offsets of different partitions have no order.
    """
    return dedupe_by_key(log, ["topic", "key", "value"], ["timestamp", "partition", "offset"])


def events_deduplicated(log: DataFrame) -> DataFrame:
    """Flat event rows of the log, each event once."""
    return decode_events(first_deliveries(log))


def late_arrivals(log: DataFrame, late_after: float = LATE_AFTER) -> DataFrame:
    """Per topic: dated, undated and late events, the longest delay and the 99% delay.

    A delay is the log time minus the event's creation time, in seconds. ``delay_99_seconds`` is the
    smallest delay that at least 99% of the dated events do not exceed. It is located by minutes
    first and then exactly within one minute, so no task holds all delays of a topic.
    """
    created = creation_time(F.get_json_object(decode_payload("value"), "$.CreationTime"))
    micros = F.unix_micros("timestamp") - F.unix_micros("created")
    valid = log.where(is_json_object(decode_payload("value"))).select("topic", "timestamp", created.alias("created"))
    delays = valid.select("topic", "created", (micros / 1e6).alias("delay"))
    topics = log.select("topic").distinct()
    counts = delays.groupBy("topic").agg(
        F.count("created").alias("dated"), F.count_if(F.col("created").isNull()).alias("undated"),
        F.count_if(F.col("delay") >= late_after).alias("late"), F.max("delay").alias("max_delay_seconds"),
    )
    known = delays.where("delay is not null").withColumn("minute", F.floor(F.col("delay") / 60))
    whole, upto = Window.partitionBy("topic"), Window.partitionBy("topic").orderBy("minute")
    minutes = known.groupBy("topic", "minute").count().select(
        "topic", "minute", F.ceil(F.sum("count").over(whole) * 99 / F.lit(100)).alias("wanted"),
        F.sum("count").over(upto).alias("reached"), "count",
    ).where("reached >= wanted and reached - count < wanted")
    within = Window.partitionBy("topic").orderBy("delay")
    exact = (
        known.join(minutes.withColumnRenamed("count", "held"), ["topic", "minute"])
        .groupBy("topic", "delay", "wanted", "reached", "held").count()
        .withColumn("place", F.col("reached") - F.col("held") + F.sum("count").over(within))
        .where("place >= wanted").groupBy("topic").agg(F.min("delay").alias("delay_99_seconds"))
    )
    none = F.lit(0).cast("long")
    return topics.join(counts, "topic", "left").join(exact, "topic", "left").select(
        "topic", *[F.coalesce(c, none).alias(c) for c in ("dated", "undated", "late")], "max_delay_seconds", "delay_99_seconds"
    )
