-- The twenty busiest message keys and their share of all messages.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
), c AS (SELECT decode(key) AS host_key, count(*) AS messages FROM msg GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY messages DESC, host_key ASC NULLS LAST)::INTEGER AS rank, host_key, messages,
             messages / (SELECT sum(messages) FROM c) AS share FROM c)
SELECT * FROM r WHERE rank <= 20
