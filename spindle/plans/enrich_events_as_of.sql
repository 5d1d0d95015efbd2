-- Readable events with the inventory lines of the delivery in force on their UTC day.
WITH {decoded_events},
parsed AS (
    SELECT as_of, string_split(regexp_replace(value, ',+$', ''), ',') AS t
    FROM inventory_days WHERE NOT starts_with(value, 'key')
),
held AS (SELECT DISTINCT as_of, t[1] AS key, array_to_string(t[2:5], ',') AS val FROM parsed WHERE len(t) >= 5),
lists AS (SELECT as_of, key, list(val ORDER BY encode(val)) AS inventory FROM held GROUP BY as_of, key),
deliveries AS (SELECT DISTINCT as_of FROM inventory_days),
dated AS (
    SELECT e.*, decode(key) AS host_key, (SELECT max(as_of) FROM deliveries WHERE as_of <= ts::DATE) AS as_of FROM events e
)
SELECT d."partition", d."offset", d.host_key, d.ts AS "timestamp", event_type, action_file_name, action_file_md5,
       action_register_key_name, action_register_data, coalesce(l.inventory, []) AS inventory
FROM dated d LEFT JOIN lists l ON l.as_of = d.as_of AND l.key = d.host_key
