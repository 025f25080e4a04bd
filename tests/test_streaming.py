"""Event ingestion as a stream: same rows as the batch decode, and restarts add nothing."""

import os

import pytest

from orebody.streaming import (
    batch_folder_sink,
    decode_events,
    decode_failures,
    event_ingest,
    quarantining_sink,
    subscribed,
    topic_stream,
)
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    """The stored message log cut into several files, standing in for a topic subscription."""
    out = str(tmp_path_factory.mktemp("log") / "messages")
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "event_messages.parquet"))
    log.repartition(4).write.parquet(out)
    return out


def _stream(spark, path):
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_matches_batch_and_restart_adds_nothing(spark, log_dir, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = event_ingest(_stream(spark, log_dir), batch_folder_sink(out), ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    streamed = spark.read.parquet(out).drop("batch")
    expected = decode_events(subscribed(spark.read.parquet(log_dir)))
    assert streamed.count() == expected.count() > 0
    assert _sorted(streamed) == _sorted(expected)

    q = event_ingest(_stream(spark, log_dir), batch_folder_sink(out), ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    assert spark.read.parquet(out).count() == expected.count()


def test_replayed_batch_replaces_itself(spark, tmp_path):
    sink = batch_folder_sink(str(tmp_path / "out"))
    batch = spark.range(5)
    sink(batch, 0)
    sink(batch, 0)
    sink(batch, 1)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_quarantine_sink_splits_events_and_failures(spark, log_dir, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    sink = quarantining_sink(batch_folder_sink(good), batch_folder_sink(bad))
    q = event_ingest(
        _stream(spark, log_dir), sink, str(tmp_path / "ckpt"), trigger={"availableNow": True}, decode=False
    )
    q.awaitTermination()
    log = subscribed(spark.read.parquet(log_dir))
    assert spark.read.parquet(good).count() == decode_events(log).count()
    assert _sorted(spark.read.parquet(bad).drop("batch")) == _sorted(decode_failures(log))


def test_topic_stream_options(spark):
    stream = None
    try:
        stream = topic_stream(spark, "broker:9092")
    except Exception as err:  # the Kafka source is not on this classpath
        assert "kafka" in str(err).lower()
    assert stream is None or stream.isStreaming


def test_registered_ingestion_replays_the_whole_log(spark):
    from orebody import jobs

    base = data_dir("sf0.01")
    appended = jobs.event_ingest(spark, base)
    expected = decode_events(subscribed(spark.read.parquet(os.path.join(base, "event_messages.parquet"))))
    assert _sorted(appended) == _sorted(expected)


def test_registered_ingestion_reads_a_folder_of_log_files(spark, log_dir, tmp_path):
    import shutil

    from orebody import jobs

    base = str(tmp_path / "tables")
    shutil.copytree(log_dir, os.path.join(base, "event_messages.parquet"))
    appended = jobs.event_ingest(spark, base)
    assert _sorted(appended) == _sorted(decode_events(subscribed(spark.read.parquet(log_dir))))
