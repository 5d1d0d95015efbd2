-- Earliest sighting of each non-empty file hash in the scan files and in the topic.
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
scans AS (
    SELECT string_split(val, ',')[2] AS file_md5,
           CASE WHEN regexp_full_match(regexp_replace(string_split(val, ',')[4], '^[ \t]+|[ \t]+$', '', 'g'),
                                       '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(regexp_replace(string_split(val, ',')[4], '^[ \t]+|[ \t]+$', '', 'g'),
                                  '%Y-%m-%d')::DATE END AS d
    FROM main_kv
),
sides AS (
    SELECT file_md5, 1 AS s, d, 0 AS m, NULL::TIMESTAMP AS t FROM scans WHERE file_md5 <> ''
    UNION ALL
    SELECT action_file_md5, 0, NULL::DATE, 1, ts FROM events WHERE action_file_md5 <> ''
),
agg AS (
    SELECT file_md5, sum(s)::BIGINT AS scan_lines, min(d) AS first_scan_day, sum(m)::BIGINT AS messages,
           min(t) AS first_message
    FROM sides GROUP BY file_md5
)
SELECT file_md5, scan_lines, first_scan_day, messages, first_message,
       CASE WHEN first_message IS NULL THEN CASE WHEN first_scan_day IS NOT NULL THEN 'scan' END
            WHEN first_scan_day IS NULL THEN 'topic'
            WHEN first_scan_day < CAST(first_message AS DATE) THEN 'scan'
            WHEN first_scan_day > CAST(first_message AS DATE) THEN 'topic'
            ELSE 'both' END AS first_source
FROM agg
