"""Event ingestion for batch logs and Structured Streaming."""

from orebody.streaming.events import (
    DEFAULT_TOPIC_PREFIX,
    batch_folder_sink,
    decode_events,
    decode_failures,
    event_ingest,
    jdbc_batch_sink,
    log_file_stream,
    quarantining_sink,
    stream_append,
    stream_decode,
    subscribed,
    topic_counts,
    topic_pattern,
    topic_stream,
)

__all__ = [
    "DEFAULT_TOPIC_PREFIX",
    "batch_folder_sink",
    "decode_events",
    "decode_failures",
    "event_ingest",
    "jdbc_batch_sink",
    "log_file_stream",
    "quarantining_sink",
    "stream_append",
    "stream_decode",
    "subscribed",
    "topic_counts",
    "topic_pattern",
    "topic_stream",
]
