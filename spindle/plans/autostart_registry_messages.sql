-- Registry events writing autostart (Run) keys, keyed by message time.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
)
SELECT encode(CAST((epoch_us(ts) - ((epoch_us(ts) % 1000) + 1000) % 1000) // 1000 AS VARCHAR)) AS key, value FROM events
WHERE event_type IN ('4', '5') AND contains(action_register_key_name, '\Run')
