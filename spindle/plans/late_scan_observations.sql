-- Scan lines observed more than seven days before the day of their scan file.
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
dated AS (
    SELECT path, line_no, key,
           CASE WHEN regexp_full_match(regexp_extract(path, '(?:^|/)scans/([^/]+)/', 1), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(regexp_extract(path, '(?:^|/)scans/([^/]+)/', 1), '%Y-%m-%d')::DATE END AS file_day,
           CASE WHEN regexp_full_match(regexp_replace(string_split(val, ',')[4], '^[ \t]+|[ \t]+$', '', 'g'),
                                       '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(regexp_replace(string_split(val, ',')[4], '^[ \t]+|[ \t]+$', '', 'g'),
                                  '%Y-%m-%d')::DATE END AS seen_on
    FROM main_kv
)
SELECT path, line_no, key, file_day, seen_on, (file_day - seen_on)::INTEGER AS lag_days
FROM dated WHERE file_day - seen_on > 7
