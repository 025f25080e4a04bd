WITH messages AS (
    SELECT DISTINCT topic, key, value FROM event_messages
    WHERE regexp_full_match(topic, 'evt_.*') AND CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END
), placed AS (
    SELECT CAST(decode(value) ->> '$.Lat' AS DOUBLE) AS lat, CAST(decode(value) ->> '$.Long' AS DOUBLE) AS long, decode(value) ->> '$.ClientId' AS client
    FROM messages WHERE json_type(decode(value), '$.Lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(decode(value), '$.Long') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), cells AS (
    SELECT CAST(least(floor(lat), 89) AS INT) AS y, CAST(CASE WHEN long = 180 THEN -180 ELSE floor(long) END AS INT) AS x, client
    FROM placed WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
), own AS (
    SELECT y, x, count(*) AS events FROM cells GROUP BY y, x
), touching AS (
    SELECT a.y, a.x, b.y AS y2, b.x AS x2 FROM own a JOIN own b
    ON abs(a.y - b.y) <= 1 AND (abs(a.x - b.x) <= 1 OR abs(a.x - b.x) = 359)
), sums AS (
    SELECT t.y, t.x, sum(events) AS nearby FROM touching t JOIN own o ON o.y = t.y2 AND o.x = t.x2 GROUP BY t.y, t.x
), spots AS (
    SELECT t.y, t.x, any_value(mine.nearby) AS nearby FROM touching t JOIN sums mine ON mine.y = t.y AND mine.x = t.x
    JOIN sums other ON other.y = t.y2 AND other.x = t.x2 GROUP BY t.y, t.x HAVING max(other.nearby) <= any_value(mine.nearby)
)
SELECT s.y AS cell_lat, s.x AS cell_long, any_value(o.events) AS events, CAST(any_value(s.nearby) AS BIGINT) AS nearby, count(DISTINCT client) AS clients
FROM spots s JOIN own o ON o.y = s.y AND o.x = s.x JOIN touching t ON t.y = s.y AND t.x = s.x JOIN cells c ON c.y = t.y2 AND c.x = t.x2
GROUP BY s.y, s.x
