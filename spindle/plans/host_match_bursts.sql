-- Matches completing two or more distinct matches from one asset within 10 minutes.
WITH  {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
),
records AS (SELECT DISTINCT key, value, ts FROM matches WHERE key IS NOT NULL),
counted AS (
    SELECT key, ts, count(*) OVER (PARTITION BY key ORDER BY epoch_us(ts)
                                   RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS matches_in_span
    FROM records
)
SELECT decode(key) AS host_key, ts AS "timestamp", matches_in_span FROM counted WHERE matches_in_span >= 2
