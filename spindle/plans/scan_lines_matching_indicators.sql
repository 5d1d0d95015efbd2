-- Scan lines an indicator rule matches, with the asset's inventory lines.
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
scan_events AS (
    SELECT path, line_no, key, string_split(val, ',')[3] AS event_type, string_split(val, ',')[1] AS action_file_name,
           string_split(val, ',')[2] AS action_file_md5, '' AS action_register_key_name, '' AS action_register_data,
           string_split(val, ',')[4] AS seen_on
    FROM main_kv
)
SELECT e.path, e.line_no, e.key, e.action_file_name, e.action_file_md5, e.event_type, e.seen_on, r.indicator_id,
       l.val AS lookup_val
FROM scan_events e JOIN ioc_patterns r ON r.event_type = e.event_type AND (CASE r.field WHEN 'event_type' THEN e.event_type WHEN 'action_file_name' THEN e.action_file_name
                    WHEN 'action_file_md5' THEN e.action_file_md5
                    WHEN 'action_register_key_name' THEN e.action_register_key_name
                    WHEN 'action_register_data' THEN e.action_register_data END) LIKE r.pattern
LEFT JOIN lookup_kv l ON l.key = e.key
