-- One row per distinct key, value and timestamp: first copy and copy count.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
)
SELECT arg_min("partition", ("partition", "offset")) AS "partition", arg_min("offset", ("partition", "offset")) AS "offset",
       count(*) AS copies
FROM msg GROUP BY key, value, ts
