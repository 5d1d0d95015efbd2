-- Matches linked through a shared asset or file hash within five minutes, one row per linked group.
WITH RECURSIVE {decoded_events},
copies AS (
    SELECT *, row_number() OVER (PARTITION BY key, value, ts ORDER BY "partition", "offset") AS copy
    FROM events WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
),
matches AS (
    SELECT *, row_number() OVER (ORDER BY ts, "partition", "offset") AS id FROM copies WHERE copy = 1
),
sessions AS (
    SELECT id, 'host' AS kind, key AS name, ts FROM matches WHERE key IS NOT NULL
    UNION ALL SELECT id, 'hash', encode(action_file_md5), ts FROM matches WHERE action_file_md5 <> ''
),
-- Links between successive matches of one asset or hash are enough.
links AS (
    SELECT id AS a, lag(id) OVER w AS b, epoch_us(ts) - lag(epoch_us(ts)) OVER w AS pause
    FROM sessions WINDOW w AS (PARTITION BY kind, name ORDER BY ts, id)
),
both_ways AS (
    SELECT a, b FROM links WHERE pause <= 300000000 UNION SELECT b, a FROM links WHERE pause <= 300000000
),
reached AS (
    SELECT id, id AS other FROM matches
    UNION SELECT r.id, l.b FROM reached r JOIN both_ways l ON l.a = r.other
),
grouped AS (SELECT id, min(other) AS incident FROM reached GROUP BY id)
SELECT arg_min(m."partition", m.id) AS "partition", arg_min(m."offset", m.id) AS "offset", min(m.ts) AS first_match,
       max(m.ts) AS last_match, count(*) AS matches,
       coalesce(list_sort(list(DISTINCT decode(m.key)) FILTER (m.key IS NOT NULL)), []) AS hosts,
       coalesce(list_sort(list(DISTINCT m.action_file_md5) FILTER (m.action_file_md5 <> '')), []) AS hashes
FROM matches m JOIN grouped USING (id) GROUP BY incident
