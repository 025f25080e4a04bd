SELECT topic, "partition", "offset", decode(value) AS raw FROM event_messages WHERE regexp_full_match(topic, 'evt_.*') AND (value IS NULL OR NOT coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END, false))
