"""The current state of every meeting, kept while events arrive late, twice and with only some fields.

Spark keeps one state per meeting in the stream's checkpoint: the events seen, each by a digest, with
the place in the log of its first delivery and the fields it carries. A batch touches only the meetings
it has events of and writes their new rows to a folder of its own, which a replay replaces. The order of
arrival therefore changes nothing, and a stopped stream goes on where it was.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orebody.functions.events import decode_payload, is_json_object, parse_json
from orebody.schemas import event_schema
from orebody.streaming.activity import creation_time
from orebody.streaming.events import DEFAULT_TOPIC_PREFIX, batch_folder_sink, subscribed

# Fields of which the latest known value is kept.
TEXTS, NUMBERS = ["EventLabel", "ClientId", "SessionId"], ["Lat", "Long"]
# Stands for a creation time that cannot be read: earlier than any other.
_UNREAD = -(2**63)
_ROW = f"events long, first_created long, last_created long, {', '.join(f'{f} string' for f in TEXTS)}, {', '.join(f'{f} double' for f in NUMBERS)}"


def _meeting_events(log_stream: DataFrame, prefix: str) -> DataFrame:
    """One row per message of a meeting: its identity, place in the log, creation time and fields."""
    value = decode_payload("value")
    rows = subscribed(log_stream, prefix).where(is_json_object(value)).select(
        "topic", F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"), F.unix_micros("timestamp").alias("logged"),
        "partition", "offset", parse_json(value, event_schema()).alias("event"),
    )
    fields = [F.col(f"event.{f}").alias(f) for f in TEXTS]
    fields += [F.when(~F.isnan(f"event.{f}"), F.col(f"event.{f}")).alias(f) for f in NUMBERS]
    created = F.unix_micros(creation_time(F.col("event.CreationTime")))
    return rows.where("event.MeetingId is not null").select(
        F.col("event.MeetingId").alias("MeetingId"), F.concat_ws("/", "topic", F.coalesce("key", F.lit("-")), "value").alias("id"),
        F.coalesce(created, F.lit(_UNREAD)).alias("created"), "logged", "topic", "partition", "offset", F.to_json(F.struct(*fields)).alias("fields"),
    )


def summary(events: dict[str, list]) -> dict:
    """A meeting's row from its events (creation time, log time, topic, partition, offset, fields)."""
    known = [e[0] for e in events.values() if e[0] != _UNREAD]
    row = {"events": len(events), "first_created": min(known, default=None), "last_created": max(known, default=None)}
    for event in sorted(events.values(), key=lambda e: e[:5]):
        row |= event[5]
    return row


def _fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's messages to a meeting's events and give its new row."""
    events = json.loads(state.get[0]) if state.exists else {}
    for batch in batches:
        for _, id_, created, logged, topic, partition, offset, fields in batch.itertuples(index=False):
            # Of several deliveries the first in the log counts, whichever arrives first.
            if id_ not in events or (logged, partition, offset) < (events[id_][1], *events[id_][3:5]):
                events[id_] = [int(created), int(logged), topic, int(partition), int(offset), json.loads(fields)]
    state.update((json.dumps(events),))
    yield pd.DataFrame({"MeetingId": [key[0]], "row": [json.dumps(summary(events))]})


def follow_meetings(
    log_stream: DataFrame, state: str, prefix: str = DEFAULT_TOPIC_PREFIX, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start or resume following the meetings of a message stream; everything is kept under ``state``."""
    rows = _meeting_events(log_stream, prefix).groupBy("MeetingId").applyInPandasWithState(
        _fold, "MeetingId string, row string", "events string", "update", GroupStateTimeout.NoTimeout
    )
    writer = rows.writeStream.outputMode("update").foreachBatch(batch_folder_sink(os.path.join(state, "rows")))
    writer = writer.option("checkpointLocation", os.path.join(state, "checkpoint"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def meeting_state(spark: SparkSession, state: str) -> DataFrame:
    """One row per meeting: events, first and last creation time, and the latest known value of each field."""
    rows = spark.read.schema("MeetingId string, row string, batch int").parquet(os.path.join(state, "rows"))
    last = rows.groupBy("MeetingId").agg(F.max_by("row", "batch").alias("row"))
    found = last.select("MeetingId", F.from_json("row", _ROW).alias("row")).select("MeetingId", "row.*")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("first_created", "last_created")})
