-- Hashes that no match carries, on two or more assets with a match, and how much commoner they are there.
WITH {decoded_events},
hosts AS (SELECT key, bool_or(event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')) AS hit FROM events WHERE key IS NOT NULL GROUP BY key),
pairs AS (SELECT DISTINCT action_file_md5, key FROM events WHERE key IS NOT NULL AND action_file_md5 <> ''),
carried AS (SELECT action_file_md5 FROM events WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')),
found AS (
    SELECT action_file_md5, count(*) FILTER (hit) AS hit_hosts, count(*) AS hosts FROM pairs JOIN hosts USING (key)
    WHERE action_file_md5 NOT IN (SELECT action_file_md5 FROM carried) GROUP BY 1
)
SELECT action_file_md5, hit_hosts, hosts,
       (hit_hosts / (SELECT count(*) FROM hosts WHERE hit)) / (hosts / (SELECT count(*) FROM hosts)) AS lift
FROM found WHERE hit_hosts >= 2
