-- Empty values, longest value and distinct values of each event field.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
), long_fields AS (
    SELECT 'event_type' AS field, event_type AS v FROM events
    UNION ALL SELECT 'action_file_name', action_file_name FROM events
    UNION ALL SELECT 'action_file_md5', action_file_md5 FROM events
    UNION ALL SELECT 'action_register_key_name', action_register_key_name FROM events
    UNION ALL SELECT 'action_register_data', action_register_data FROM events
)
SELECT field, count(*) FILTER (WHERE v = '') AS empty, max(octet_length(encode(v)))::BIGINT AS max_bytes,
       count(DISTINCT v) AS distinct_values
FROM long_fields GROUP BY field
