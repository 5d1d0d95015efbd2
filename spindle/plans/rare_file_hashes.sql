-- Non-empty file hashes seen under at most two distinct message keys.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
)
SELECT action_file_md5, count(DISTINCT key) AS hosts, count(*) AS messages, min(ts) AS first_seen
FROM events WHERE action_file_md5 <> '' GROUP BY action_file_md5 HAVING count(DISTINCT key) <= 2
