-- One row per asset key across scans, inventory and topic.
WITH  parsed_main AS (
    SELECT path, line_no, value, starts_with(value, 'key') AS header,
           string_split(regexp_replace(value, ',+$', ''), ',') AS t,
           CASE WHEN value = '' THEN 1 WHEN regexp_replace(value, ',+$', '') = '' THEN 0
                ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS fields
    FROM main_text
),
main_kv AS (
    SELECT path, line_no, t[1] AS key, array_to_string(t[2:5], ',') AS val
    FROM parsed_main WHERE NOT header AND fields >= 5
), parsed_lookup AS (
    SELECT path, line_no, value, starts_with(value, 'key') AS header,
           string_split(regexp_replace(value, ',+$', ''), ',') AS t,
           CASE WHEN value = '' THEN 1 WHEN regexp_replace(value, ',+$', '') = '' THEN 0
                ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS fields
    FROM lookup_text
),
lookup_kv AS (
    SELECT path, line_no, t[1] AS key, array_to_string(t[2:5], ',') AS val
    FROM parsed_lookup WHERE NOT header AND fields >= 5
),
 {decoded_events},
matches AS (
    SELECT * FROM events
    WHERE event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
),
sides AS (
    SELECT key, 1 AS s, 0 AS i, 0 AS m, 0 AS x, NULL::TIMESTAMP AS t FROM main_kv
    UNION ALL SELECT key, 0, 1, 0, 0, NULL FROM lookup_kv
    UNION ALL SELECT decode(key), 0, 0, 1,
           CASE WHEN reason IS NULL AND event_type = '3' AND (action_file_name = 'bad.exe' OR action_file_md5 = '99999999')
                THEN 1 ELSE 0 END, ts
    FROM decoded WHERE key IS NOT NULL
)
SELECT key, sum(s)::BIGINT AS scan_lines, sum(i)::BIGINT AS inventory_lines, sum(m)::BIGINT AS messages,
       sum(x)::BIGINT AS matches, max(t) AS last_message
FROM sides GROUP BY key
