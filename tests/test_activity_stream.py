"""The running hourly count: stopped, failed and resumed runs. All messages are made up."""

import datetime as dt
import json

import pytest

from orebody import jobs
from orebody.streaming import activity_stream, events
from orebody.streaming.activity import creation_time
from orebody.streaming.activity import events_deduplicated
from pyspark.sql import functions as F
from tests.helpers import data_dir

LOG = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
ONCE = {"availableNow": True}


def message(offset, hour, client, number=None):
    value = json.dumps({"CreationTime": f"2024-01-01T{hour:02}:10:00Z" if hour is not None else "soon", "ClientId": client, "n": number or offset})
    return b"k", value.encode(), "evt_a", 0, offset, dt.datetime(2024, 1, 2), 0


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(str(folder))


def counted(spark, state):
    return sorted(((r.hour.hour if r.hour else None, r.events, r.clients) for r in activity_stream.hourly_counts(spark, str(state)).collect()), key=str)


def stream(spark, folder):
    schema = spark.createDataFrame([], LOG).schema
    return events.log_file_stream(spark, str(folder), schema, max_files_per_trigger=1)


def test_a_resumed_count_reads_new_files_only(spark, tmp_path):
    log, state = tmp_path / "log", tmp_path / "state"
    add_file(spark, log, [message(1, 5, "a"), message(2, 5, "b"), message(3, None, None)])
    first = activity_stream.count_hourly(stream(spark, log), str(state), trigger=ONCE)
    first.awaitTermination()
    assert counted(spark, state) == [(5, 2, 2), (None, 1, 0)]
    # A redelivery of the second message, a late event, and a client seen before.
    add_file(spark, log, [message(9, 5, "b", number=2), message(10, 5, "a"), message(11, 4, "c")])
    second = activity_stream.count_hourly(stream(spark, log), str(state), trigger=ONCE)
    second.awaitTermination()
    assert sum(p.numInputRows for p in second.recentProgress) == 3
    assert counted(spark, state) == [(4, 1, 1), (5, 3, 2), (None, 1, 0)]


def test_a_run_that_fails_between_batches_counts_nothing_twice(spark, tmp_path, monkeypatch):
    log, state = tmp_path / "log", tmp_path / "state"
    for i in range(3):
        add_file(spark, log, [message(10 * i + j, 6 + j % 2, f"c{i}") for j in range(4)])
    whole = activity_stream.batch_folder_sink

    def failing(folder):
        write = whole(folder)

        def sink(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up failure after a write")

        return sink

    monkeypatch.setattr(activity_stream, "batch_folder_sink", failing)
    with pytest.raises(Exception, match="made-up failure"):
        activity_stream.count_hourly(stream(spark, log), str(state), trigger=ONCE).awaitTermination()
    monkeypatch.undo()
    activity_stream.count_hourly(stream(spark, log), str(state), trigger=ONCE).awaitTermination()
    assert counted(spark, state) == [(6, 6, 3), (7, 6, 3)]


def test_counts_equal_those_of_the_stored_log(spark):
    base = data_dir("odd")
    stored = events_deduplicated(jobs._stored_log(spark, base)).groupBy(
        "topic", F.date_trunc("hour", creation_time(F.col("CreationTime"))).alias("hour")
    ).agg(F.count(F.lit(1)), F.count_distinct("ClientId"))
    assert sorted(map(tuple, jobs.event_activity_hourly(spark, base).collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
