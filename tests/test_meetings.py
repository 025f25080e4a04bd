"""Meetings followed over several runs, whatever the order of arrival. All messages are made up."""

import datetime as dt
import itertools
import json

from orebody.streaming import events, meetings

LOG = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def message(offset, created, **fields):
    value = json.dumps({"MeetingId": "m", "CreationTime": created} | fields).encode()
    return None, value, "evt_a", 0, offset, dt.datetime(2024, 1, 2, 0, offset), 0


def test_late_and_partial_events_fill_gaps_only(spark, tmp_path):
    late = message(5, "2024-01-01T08:00:00Z", EventLabel="old", ClientId="c", Lat=1.5)
    rows = [message(1, "2024-01-01T09:00:00Z", EventLabel="new", Lat="2.5"), message(2, "soon", SessionId="s"), late]
    rows.append(rows[0][:4] + (9, dt.datetime(2024, 1, 3), 0))
    found = set()
    for n, order in enumerate(itertools.islice(itertools.permutations(rows), 0, 24, 11)):
        log, state = str(tmp_path / f"log{n}"), str(tmp_path / f"state{n}")
        for part in (order[:2], order[2:]):
            spark.createDataFrame(part, LOG).coalesce(1).write.mode("append").parquet(log)
            stream = events.log_file_stream(spark, log, spark.createDataFrame([], LOG).schema)
            meetings.follow_meetings(stream, state, trigger={"availableNow": True}).awaitTermination()
        found |= {tuple(r) for r in meetings.meeting_state(spark, state).collect()}
    assert found == {("m", 3, dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 9), "new", "c", "s", 1.5, None)}
