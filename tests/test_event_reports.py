"""Strict decoding, redeliveries and late events. All messages are made up."""

import datetime as dt
import json
import math

import pytest

from orebody import jobs
from orebody.functions.events import is_json_object
from orebody.sources.tables import read_raw
from orebody.streaming import activity, batch_folder_sink, event_ingest, log_file_stream
from tests.helpers import data_dir

LOG = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
NOON = dt.datetime(2024, 1, 1, 12)


@pytest.mark.parametrize(
    "text",
    ['{"a":1}{"b":2}', '{"a":1} trailing', "{'a': 1}", '{"a":"x\ny"}', '{"a":NaN}', "[1]", "3", "", None, '{"a":1},{"b":2}', '{"a":1', '"{}"', "null"],
)
def test_text_that_is_not_one_json_object(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object("t")).first()[0] is False


@pytest.mark.parametrize("text", ["{}", ' {"a": {"b": [1, null]}} ', '{"a":"[{\\"x\\"}]"}', '{"a":"x\\ny","a":2}', '{"v":null}'])
def test_valid_objects(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object("t")).first()[0] is True


def message(offset, created, topic="evt_a", key=b"k", minutes=0, partition=0, **fields):
    value = json.dumps({"CreationTime": created, "ClientId": "c", "n": offset} | fields).encode()
    return key, value, topic, partition, offset, NOON + dt.timedelta(minutes=minutes), 0


def test_redeliveries_count_once(spark):
    first = message(1, "2024-01-01T11:00:00Z")
    again = first[:4] + (9, NOON + dt.timedelta(hours=2), 0)
    elsewhere = first[:3] + (1, 0, NOON + dt.timedelta(hours=1), 0)
    no_key = (None,) + first[1:4] + (20,) + first[5:]
    log = spark.createDataFrame([again, first, elsewhere, no_key, no_key[:4] + (21,) + no_key[5:]], LOG)
    rows = activity.events_deduplicated(log).select("partition", "offset").collect()
    assert sorted(map(tuple, rows)) == [(0, 1), (0, 20)]


def test_delays_at_the_edges(spark):
    created = ["2024-01-01T11:00:00Z", "2024-01-01T11:00:00.000001Z", "2024-01-01T12:30:00Z", "2024-13-01T11:00:00Z", None, "11:00"]
    rows = [message(i, c) for i, c in enumerate(created)] + [(None, b"[]", "evt_b", 0, 1, NOON, 0)]
    got = {r.topic: tuple(r)[1:] for r in activity.late_arrivals(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {"evt_a": (3, 3, 1, 3600.0, 3600.0), "evt_b": (0, 0, 0, None, None)}


def test_delays_equal_a_plain_ranking(spark):
    log = read_raw(spark, data_dir("sf0.01"), "event_messages").where("topic like 'evt_%'").toPandas()
    delays = {}
    for topic, value, logged in zip(log["topic"], log["value"], log["timestamp"]):
        found = delays.setdefault(topic, [])
        try:
            event = json.loads(bytes(value))
            created = dt.datetime.fromisoformat(event["CreationTime"].replace("Z", "+00:00")).replace(tzinfo=None)
            found.append((logged.to_pydatetime() - created).total_seconds())
        except (TypeError, KeyError, ValueError, AttributeError):
            continue
    for row in jobs.event_late_arrivals(spark, data_dir("sf0.01")).collect():
        own = sorted(delays.pop(row.topic))
        assert (row.dated, row.late) == (len(own), sum(d >= 3600 for d in own))
        assert row.delay_99_seconds == pytest.approx(own[math.ceil(0.99 * len(own)) - 1])
        assert row.max_delay_seconds == pytest.approx(own[-1])
    assert not delays


def test_a_backlog_is_read_in_several_batches(spark, tmp_path):
    log = spark.createDataFrame([message(i, "2024-01-01T11:00:00Z") for i in range(40)], LOG)
    log.repartition(4).write.parquet(str(tmp_path / "log"))
    stream = log_file_stream(spark, str(tmp_path / "log"), log.schema, max_bytes_per_trigger=1)
    event_ingest(stream, batch_folder_sink(str(tmp_path / "out")), str(tmp_path / "state"), trigger={"availableNow": True}).awaitTermination()
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.select("batch").distinct().count() == 4 and stored.count() == 40
