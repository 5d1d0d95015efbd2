-- Pauses of more than twelve hours between an asset's messages, and those that still last.
WITH msg AS (SELECT key, timezone('UTC', "timestamp") AS ts FROM action_topic),
pauses AS (SELECT key, ts, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS following FROM msg WHERE key IS NOT NULL)
SELECT decode(key) AS host_key, ts AS silent_from, following AS silent_until
FROM pauses
WHERE epoch_us(coalesce(following, (SELECT max(ts) FROM msg))) - epoch_us(ts) > 43200000000
