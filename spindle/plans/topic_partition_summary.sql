-- Per partition: offsets, gaps, time range and unreadable payloads.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
)
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, min(ts) AS min_timestamp, max(ts) AS max_timestamp,
       count(*) FILTER (WHERE reason IS NOT NULL) AS unreadable
FROM decoded GROUP BY "partition"
