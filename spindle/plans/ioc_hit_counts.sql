-- Per indicator rule: hits, distinct assets and first hit.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
), hits AS (
    SELECT r.indicator_id, e.key, e.ts FROM events e JOIN ioc_patterns r ON r.event_type = e.event_type
    WHERE (CASE r.field WHEN 'event_type' THEN e.event_type WHEN 'action_file_name' THEN e.action_file_name
                    WHEN 'action_file_md5' THEN e.action_file_md5
                    WHEN 'action_register_key_name' THEN e.action_register_key_name
                    WHEN 'action_register_data' THEN e.action_register_data END) LIKE r.pattern
)
SELECT r.indicator_id, r.pattern, count(h.indicator_id) AS hits, count(DISTINCT h.key) AS hosts, min(h.ts) AS first_hit
FROM ioc_patterns r LEFT JOIN hits h ON h.indicator_id = r.indicator_id
GROUP BY r.indicator_id, r.pattern
