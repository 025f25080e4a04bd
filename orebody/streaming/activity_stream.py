"""Hourly activity as a running count that a stopped stream takes up again.

The stream drops redeliveries with Spark's own keyed state, so every event reaches the count once,
however late it is delivered again. Each micro-batch adds its counts by topic and hour, and the
clients it saw in them, to a folder of its own; a batch that is replayed after a failure replaces that
folder. Reading the result adds these small counts up and never opens the log again.

Everything lies under one state folder that the caller names: ``checkpoint`` (what was read and which
events were seen), ``counts`` and ``clients``.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orebody.functions.events import decode_payload, is_json_object
from orebody.streaming.activity import creation_time
from orebody.streaming.events import DEFAULT_TOPIC_PREFIX, batch_folder_sink, stream_append, subscribed

_COUNTS = "topic string, hour timestamp, events long, batch int"
_CLIENTS = "topic string, hour timestamp, ClientId string, batch int"


def once_each(log_stream: DataFrame, prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """``topic``, ``hour`` of creation and ``ClientId`` of every event of a message stream, redeliveries dropped.

    Messages equal in topic, key and value are one event; null keys are equal. The state holds two
    digests per event for as long as the stream lives, because a redelivery may come at any time.
    """
    value = decode_payload("value")
    field = lambda name: F.get_json_object(value, f"$.{name}")
    return (
        subscribed(log_stream, prefix).where(is_json_object(value))
        .select(
            "topic", F.sha2("key", 256).alias("key_digest"), F.sha2("value", 256).alias("value_digest"),
            F.date_trunc("hour", creation_time(field("CreationTime"))).alias("hour"), field("ClientId").alias("ClientId"),
        )
        .dropDuplicates(["topic", "key_digest", "value_digest"]).select("topic", "hour", "ClientId")
    )


def count_hourly(
    log_stream: DataFrame, state: str, prefix: str = DEFAULT_TOPIC_PREFIX, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start or resume the running count kept under ``state``.

    A stopped or failed query goes on where its last finished micro-batch ended.
    """
    counts = batch_folder_sink(os.path.join(state, "counts"))
    clients = batch_folder_sink(os.path.join(state, "clients"))

    def add(batch: DataFrame, batch_id: int) -> None:
        kept = batch.groupBy("topic", "hour", "ClientId").count().persist()
        try:
            counts(kept.groupBy("topic", "hour").agg(F.sum("count").alias("events")), batch_id)
            clients(kept.where("ClientId is not null").drop("count"), batch_id)
        finally:
            kept.unpersist()

    return stream_append(once_each(log_stream, prefix), add, os.path.join(state, "checkpoint"), trigger)


def hourly_counts(spark: SparkSession, state: str) -> DataFrame:
    """Events and active clients per topic and clock hour, as counted so far under ``state``.

    Events without a readable creation time share one row per topic with a null hour.
    """
    counts = spark.read.schema(_COUNTS).parquet(os.path.join(state, "counts"))
    clients = spark.read.schema(_CLIENTS).parquet(os.path.join(state, "clients"))
    parts = counts.select("topic", "hour", "events", F.lit(None).cast("string").alias("ClientId")).unionByName(
        clients.select("topic", "hour", F.lit(0).cast("long").alias("events"), "ClientId").distinct()
    )
    return parts.groupBy("topic", "hour").agg(F.sum("events").alias("events"), F.count("ClientId").alias("clients"))
