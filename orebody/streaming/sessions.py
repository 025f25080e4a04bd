"""Reports on single events: sessions of clients and places where events gather.

Both start from the distinct events of the log. Clients, cells and days differ widely in size, so the
rows of one client or place are never gathered in one task: sessions are first cut within days and then
joined across them, and places are summed per cell before neighbours meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.functions.events import decode_payload, is_json_object, parse_json
from orebody.schemas import event_schema
from orebody.streaming.activity import creation_time

# Silence in seconds after which a client's session is over.
SESSION_GAP = 4 * 3600


def distinct_events(log: DataFrame, fields: list[str]) -> DataFrame:
    """``topic`` and some fields of every event, once for messages equal in topic, key and value.

    Values that are not JSON objects are left out; null keys are equal. Only digests and the fields
    asked for are shuffled, not the messages.
    """
    value = decode_payload("value")
    rows = log.where(is_json_object(value)).select(
        "topic", F.sha2("key", 256).alias("key_digest"), F.sha2("value", 256).alias("value_digest"),
        parse_json(value, event_schema()).alias("event"),
    )
    rows = rows.select("topic", "key_digest", "value_digest", *[f"event.{f}" for f in fields])
    return rows.dropDuplicates(["topic", "key_digest", "value_digest"]).select("topic", *fields)


def client_sessions(log: DataFrame, gap: float = SESSION_GAP) -> DataFrame:
    """Stretches of each client's activity that no silence longer than ``gap`` seconds interrupts.

    One row per session: client, first and last event, events, topics and distinct meetings. Events
    without a client or a readable creation time belong to none. Sessions may last any time.
    """
    events = distinct_events(log, ["ClientId", "CreationTime", "MeetingId"]).select(
        "ClientId", "topic", "MeetingId", F.unix_micros(creation_time(F.col("CreationTime"))).alias("at")
    ).where("ClientId is not null and at is not null")
    wait, day = F.lit(int(gap * 1_000_000)), F.floor(F.col("at") / 86_400_000_000)
    # Stretches within a day: a client's events of one day are sorted, never all of a client's.
    by_day = Window.partitionBy("ClientId", "day").orderBy("at")
    silent = F.coalesce(F.col("at") - F.lag("at").over(by_day) > wait, F.lit(True))
    parts = events.withColumn("day", day).withColumn("opens", F.when(silent, F.col("at"))).withColumn(
        "part", F.last("opens", ignorenulls=True).over(by_day)
    )
    counted = parts.groupBy("ClientId", "part", "topic", "MeetingId").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last"))
    # Few stretches per client and day are left to be joined over midnight.
    stretches = counted.groupBy("ClientId", "part").agg(F.max("last").alias("last"))
    by_client = Window.partitionBy("ClientId").orderBy("part")
    apart = F.coalesce(F.col("part") - F.lag("last").over(by_client) > wait, F.lit(True))
    sessions = stretches.withColumn("opens", F.when(apart, F.col("part"))).select(
        "ClientId", "part", F.last("opens", ignorenulls=True).over(by_client).alias("start")
    )
    return (
        counted.join(sessions, ["ClientId", "part"]).groupBy("ClientId", "start").agg(
            F.max("last").alias("last"), F.sum("n").alias("events"), F.sort_array(F.collect_set("topic")).alias("topics"),
            F.count_distinct("MeetingId").alias("meetings"),
        )
        .select(
            "ClientId", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
            "events", "topics", "meetings",
        )
    )


def event_hotspots(log: DataFrame) -> DataFrame:
    """Cells of one degree with at least as many events in and around them as around any cell next to them.

    ``nearby`` and ``clients`` cover a cell and its up to eight neighbours. Cells touch across the date
    line, not across a pole. Only coordinates written as JSON numbers and within range count.

    There are at most 64,800 cells, so the tables of cells are small whatever the log's size.
    """
    events = distinct_events(log, ["Lat", "Long", "ClientId"]).where("Lat between -90 and 90 and Long between -180 and 180")
    cells = events.select(
        F.least(F.floor("Lat"), F.lit(89)).cast("int").alias("cell_lat"),
        F.when(F.col("Long") == 180, -180).otherwise(F.floor("Long")).cast("int").alias("cell_long"), "ClientId",
    ).groupBy("cell_lat", "cell_long", "ClientId").count()

    def around(lat: str, long: str, alias: str):
        steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        moved = F.transform(steps, lambda s: F.struct(
            (F.col(lat) + s["i"]).alias("lat"), (F.pmod(F.col(long) + s["j"] + 180, F.lit(360)) - 180).alias("long")
        ))
        return F.explode(F.filter(moved, lambda c: c["lat"].between(-90, 89))).alias(alias)

    own = cells.groupBy("cell_lat", "cell_long").agg(F.sum("count").alias("events"))
    # Each cell gives its events to every cell around it, then its sum to be compared there.
    given = own.select("events", around("cell_lat", "cell_long", "to")).groupBy("to").agg(F.sum("events").alias("nearby"))
    sums = own.join(given.select("to.*", "nearby"), (F.col("cell_lat") == F.col("lat")) & (F.col("cell_long") == F.col("long")))
    sums = sums.select("cell_lat", "cell_long", "events", "nearby")
    highest = sums.select("nearby", around("cell_lat", "cell_long", "to")).groupBy("to").agg(F.max("nearby").alias("highest"))
    spots = sums.join(
        highest.select("to.*", "highest"),
        (F.col("cell_lat") == F.col("lat")) & (F.col("cell_long") == F.col("long")) & (F.col("nearby") >= F.col("highest")),
    ).select("cell_lat", "cell_long", "events", "nearby")
    seen = cells.where("ClientId is not null").select("ClientId", around("cell_lat", "cell_long", "to")).select("ClientId", "to.*")
    clients = spots.join(seen, (F.col("cell_lat") == F.col("lat")) & (F.col("cell_long") == F.col("long"))).groupBy(
        "cell_lat", "cell_long"
    ).agg(F.count_distinct("ClientId").alias("clients"))
    return spots.join(clients, ["cell_lat", "cell_long"], "left").select(
        "cell_lat", "cell_long", "events", "nearby", F.coalesce("clients", F.lit(0)).cast("long").alias("clients")
    )
