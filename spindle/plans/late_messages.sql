-- Messages more than five seconds behind the latest earlier message of their partition.
-- Payload decoding: five strings, each a zigzag varint byte length and UTF-8 bytes (length
-- prefixes of up to four bytes are read, which covers every length below 2**27 bytes).
WITH {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
), w AS (
    SELECT "partition", "offset", ts,
           max(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
    FROM msg
)
SELECT "partition", "offset", ts AS "timestamp", prior_us - epoch_us(ts) AS lag_us FROM w
WHERE prior_us - epoch_us(ts) > 5000000
