-- Registry changes on an asset within 10 minutes after an indicator match there.
WITH {decoded_events},
matches AS (
    SELECT DISTINCT key, ts FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
),
changes AS (
    SELECT key, value, ts, min(("partition", "offset")) AS pos, any_value(action_register_key_name) AS name,
           any_value(action_register_data) AS data
    FROM events WHERE key IS NOT NULL AND action_register_key_name <> '' GROUP BY key, value, ts
)
SELECT pos[1] AS "partition", pos[2] AS "offset", decode(c.key) AS host_key, c.ts AS "timestamp",
       name AS action_register_key_name, data AS action_register_data, max(m.ts) AS match_time
FROM changes c JOIN matches m ON m.key = c.key AND m.ts < c.ts AND m.ts >= c.ts - INTERVAL 10 MINUTE
GROUP BY c.key, c.value, c.ts, pos, name, data
