-- First sighting of every non-empty file hash.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
)
SELECT action_file_md5, min(ts) AS first_seen,
       arg_min("partition", (ts, "partition", "offset")) AS first_partition,
       arg_min("offset", (ts, "partition", "offset")) AS first_offset,
       decode(arg_min_null(key, (ts, "partition", "offset"))) AS first_host, count(*) AS messages
FROM events WHERE action_file_md5 <> '' GROUP BY action_file_md5
