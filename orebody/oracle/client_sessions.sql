WITH messages AS (
    SELECT DISTINCT topic, key, value FROM event_messages
    WHERE regexp_full_match(topic, 'evt_.*') AND CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END
), events AS (
    SELECT topic, decode(value) ->> '$.ClientId' AS ClientId, decode(value) ->> '$.MeetingId' AS meeting, decode(value) ->> '$.CreationTime' AS created
    FROM messages
), dated AS (
    SELECT topic, ClientId, meeting, try_cast(created AS TIMESTAMPTZ) AS happened FROM events
    WHERE ClientId IS NOT NULL AND regexp_full_match(created, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
), opened AS (
    SELECT *, CASE WHEN happened - lag(happened) OVER w <= INTERVAL 4 HOUR THEN 0 ELSE 1 END AS opens FROM dated WHERE happened IS NOT NULL
    WINDOW w AS (PARTITION BY ClientId ORDER BY happened)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY ClientId ORDER BY happened) AS session FROM opened
)
SELECT ClientId, min(happened) AS session_start, max(happened) AS session_end, count(*) AS events,
    list_sort(list(DISTINCT topic)) AS topics, count(DISTINCT meeting) AS meetings
FROM numbered GROUP BY ClientId, session
