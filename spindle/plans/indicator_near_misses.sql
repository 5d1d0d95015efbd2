-- Messages matching only after trimming spaces, lower-casing and dropping leading zeros.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
)
SELECT "partition", "offset", event_type, action_file_name, action_file_md5 FROM events
WHERE regexp_replace(lower(regexp_replace(event_type, '^ +| +$', '', 'g')), '^0+', '') = '3'
  AND (lower(regexp_replace(action_file_name, '^ +| +$', '', 'g')) = 'bad.exe'
       OR lower(regexp_replace(action_file_md5, '^ +| +$', '', 'g')) = '99999999')
  AND NOT (event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999'))
