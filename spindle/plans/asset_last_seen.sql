-- Each asset's latest message and message count.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
)
SELECT decode(key) AS host_key, max(ts) AS last_seen,
       arg_max("partition", (ts, "partition", "offset")) AS last_partition,
       arg_max("offset", (ts, "partition", "offset")) AS last_offset, count(*) AS messages
FROM msg WHERE key IS NOT NULL GROUP BY key
