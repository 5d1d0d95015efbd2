-- Matches with an autostart change between them and the asset's previous match.
WITH {decoded_events},
seen AS (
    SELECT *, row_number() OVER (PARTITION BY key, value, ts ORDER BY "partition", "offset") AS copy,
           event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999') AS is_match,
           regexp_matches(action_register_key_name, '\\run(once)?$', 'i') AS is_change
    FROM events WHERE key IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts, "partition", "offset") AS place
    FROM seen WHERE copy = 1
),
matches AS (
    SELECT *, lag(place) OVER w AS before, lag(ts) OVER w AS first_match
    FROM placed WHERE is_match WINDOW w AS (PARTITION BY key ORDER BY place)
)
SELECT m."partition", m."offset", decode(m.key) AS host_key, m.first_match,
       arg_min(c.action_register_key_name, c.place) AS autostart_key, count(*) AS changes, m.ts AS second_match
FROM matches m JOIN placed c ON c.key = m.key AND c.is_change AND c.place > m.before AND c.place < m.place
GROUP BY ALL
