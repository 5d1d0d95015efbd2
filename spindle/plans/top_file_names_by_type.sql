-- The ten most frequent non-empty file names per event type.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
), c AS (SELECT event_type, action_file_name, count(*) AS messages FROM events
           WHERE action_file_name <> '' GROUP BY ALL),
r AS (SELECT event_type, row_number() OVER (PARTITION BY event_type ORDER BY messages DESC, action_file_name)::INTEGER AS rank,
             action_file_name, messages FROM c)
SELECT * FROM r WHERE rank <= 10
