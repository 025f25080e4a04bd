SELECT topic, count(*) AS messages, CAST(sum(CASE WHEN (value IS NULL OR NOT coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END, false)) THEN 1 ELSE 0 END) AS BIGINT) AS undecodable FROM event_messages WHERE regexp_full_match(topic, 'evt_.*') GROUP BY topic
