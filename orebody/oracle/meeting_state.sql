WITH messages AS (
    SELECT * FROM event_messages
    WHERE regexp_full_match(topic, 'evt_.*') AND CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END
    QUALIFY row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") = 1
), events AS (
    SELECT topic, "timestamp", "partition", "offset", decode(value) AS event, decode(value) ->> '$.MeetingId' AS MeetingId,
        CASE WHEN regexp_full_match(decode(value) ->> '$.CreationTime', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
            THEN try_cast(decode(value) ->> '$.CreationTime' AS TIMESTAMPTZ) END AS created
    FROM messages
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY MeetingId ORDER BY created NULLS FIRST, "timestamp", topic, "partition", "offset") AS place
    FROM events WHERE MeetingId IS NOT NULL
)
SELECT MeetingId, count(*) AS events, min(created) AS first_created, max(created) AS last_created,
    arg_max(event ->> '$.EventLabel', place) AS EventLabel, arg_max(event ->> '$.ClientId', place) AS ClientId,
    arg_max(event ->> '$.SessionId', place) AS SessionId,
    arg_max(CASE WHEN json_type(event, '$.Lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(event ->> '$.Lat' AS DOUBLE) END, place) AS Lat,
    arg_max(CASE WHEN json_type(event, '$.Long') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(event ->> '$.Long' AS DOUBLE) END, place) AS Long
FROM ranked GROUP BY MeetingId
