"""Event ingestion: decode JSON messages of a topic family into flat rows.

The flow is the same for a batch frame (a stored message log) and a streaming frame (a
Kafka subscription): keep the subscribed topics, read each value as UTF-8 text, parse it
against the fixed event schema and promote its fields to columns. Values that are not JSON
objects go to a quarantine with their log position instead of becoming all-null rows.

For streams, ``event_ingest`` appends each micro-batch through ``foreachBatch`` with a
checkpoint, so a restart resumes from the last committed offsets. A JDBC append is
at-least-once (a replayed batch is appended again); ``batch_folder_sink`` overwrites one
folder per batch id, so a replayed batch replaces itself and the sink stays exactly-once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orebody.functions.events import decode_payload, is_json_object, parse_json
from orebody.operators.structs import flatten_struct
from orebody.schemas import event_schema

# Topic family subscribed by default: a prefix used as a regular expression, followed by '.*'.
DEFAULT_TOPIC_PREFIX = "evt_"
# Log position columns of a message.
POSITION = ["topic", "partition", "offset"]


def topic_pattern(prefix: str = DEFAULT_TOPIC_PREFIX) -> str:
    """The subscription pattern: the prefix, unescaped, then any suffix."""
    return f"{prefix}.*"


def subscribed(log: DataFrame, prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Messages whose whole topic name matches the subscription pattern."""
    return log.where(F.col("topic").rlike(f"^(?:{topic_pattern(prefix)})$"))


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    prefix: str = DEFAULT_TOPIC_PREFIX,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to every Kafka topic matching the prefix pattern, from the earliest offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", topic_pattern(prefix))
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def log_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of stored message-log files (Parquet with the Kafka source's columns).

    New files under ``folder`` (optionally only those matching ``name_glob``) are picked up
    as they arrive; a checkpointed query processes each file once. A limit of files or bytes
    per trigger splits a backlog into several micro-batches; every file is still read.
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def stream_decode(log: DataFrame, schema: StructType | None = None, keep_position: bool = False) -> DataFrame:
    """One flat row per message: the event fields (and optionally its log position).

    Works unchanged on batch and streaming frames. A value that is not a JSON object gives a
    row of nulls; use ``decode_events`` to route those to a quarantine instead.
    """
    schema = schema or event_schema()
    parsed = parse_json(decode_payload("value"), schema).alias("event")
    if not keep_position:
        return flatten_struct(log.select(parsed), "event")
    return log.select(*POSITION, parsed).select(*POSITION, "event.*")


def decode_events(
    log: DataFrame, schema: StructType | None = None, keep_position: bool = True
) -> DataFrame:
    """Flat event rows of the messages whose value is a JSON object."""
    return stream_decode(log.where(is_json_object(decode_payload("value"))), schema, keep_position)


def decode_failures(log: DataFrame) -> DataFrame:
    """Quarantine: topic, partition, offset and raw text of values that are not JSON objects.

    Null, empty, invalid JSON and JSON that is not an object (such as an array) are listed;
    objects are never listed, even with unknown or mistyped fields.
    """
    raw = decode_payload("value")
    return log.where(~is_json_object(raw)).select(*POSITION, raw.alias("raw"))


def topic_counts(log: DataFrame) -> DataFrame:
    """Per topic: messages (redeliveries included) and how many of them are undecodable."""
    bad = F.when(~is_json_object(decode_payload("value")), F.lit(1)).otherwise(F.lit(0))
    return log.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(bad).cast("long").alias("undecodable")
    )


BatchSink = Callable[[DataFrame, int], None]


def jdbc_batch_sink(url: str, table: str, properties: Mapping[str, str] | None = None) -> BatchSink:
    """A ``foreachBatch`` sink appending each batch to a database table (at-least-once)."""
    from orebody.sources.jdbc import jdbc_append

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(batch, url, table, properties)

    return write


def batch_folder_sink(base: str, fmt: str = "parquet") -> BatchSink:
    """A ``foreachBatch`` sink writing batch ``n`` to ``<base>/batch=<n>`` with overwrite.

    Replaying a batch after a failure rewrites the same folder, so no rows are duplicated.
    Readers load ``base`` as one table partitioned by ``batch``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(os.path.join(base, f"batch={batch_id}"))

    return write


def quarantining_sink(events: BatchSink, failures: BatchSink, schema: StructType | None = None) -> BatchSink:
    """A ``foreachBatch`` sink that decodes each raw batch and writes events and failures apart.

    The raw batch is persisted for the two writes and released afterwards.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            events(decode_events(kept, schema), batch_id)
            failures(decode_failures(kept), batch_id)
        finally:
            kept.unpersist()

    return write


def stream_append(
    stream: DataFrame,
    sink: BatchSink,
    checkpoint_location: str,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``sink`` in append mode, with a checkpoint.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, e.g. ``{"availableNow": True}``.
    """
    writer = (
        stream.writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_location)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def event_ingest(
    log_stream: DataFrame,
    sink: BatchSink,
    checkpoint_location: str,
    prefix: str = DEFAULT_TOPIC_PREFIX,
    trigger: Mapping[str, object] | None = None,
    decode: bool = True,
) -> StreamingQuery:
    """Subscribe, decode and append: the whole ingestion flow for a message stream.

    With ``decode=True`` each batch reaching ``sink`` holds flat event rows (with their log
    position); with ``decode=False`` the sink receives raw subscribed messages, e.g. for
    ``quarantining_sink``.
    """
    topics = subscribed(log_stream, prefix)
    stream = decode_events(topics) if decode else topics
    return stream_append(stream, sink, checkpoint_location, trigger)
