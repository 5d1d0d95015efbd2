-- 5-second windows with two or more matches, over five times the trailing hour's average per window.
WITH  {decoded_events},
matches AS (
    SELECT DISTINCT key, value, ts FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
),
per_window AS (
    SELECT make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 5000000) + 5000000) % 5000000) AS window_start, count(*) AS matches FROM matches GROUP BY 1
),
trailed AS (
    SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, matches,
           coalesce(sum(matches) OVER (ORDER BY epoch(window_start)
                                       RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING), 0) AS trailing_matches
    FROM per_window
)
SELECT window_start, window_end, matches, trailing_matches::BIGINT AS trailing_matches
FROM trailed WHERE matches >= 2 AND matches > 5.0 * trailing_matches / 720.0
