-- Readable events per 5-second window and event type.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
)
SELECT make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 5000000) + 5000000) % 5000000) AS window_start, make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 5000000) + 5000000) % 5000000 + 5000000) AS window_end, event_type, count(*) AS messages
FROM events GROUP BY ALL
