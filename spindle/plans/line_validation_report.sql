-- Per input file: header, rejected, valid and blank line counts.
WITH parsed_main AS (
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
both_inputs AS (
    SELECT 'main' AS input, path, value, header, fields FROM parsed_main
    UNION ALL
    SELECT 'lookup', path, value, header, fields FROM parsed_lookup
)
SELECT input, path, count(*) AS lines,
       count(*) FILTER (WHERE header) AS headers,
       count(*) FILTER (WHERE NOT header AND fields < 5) AS rejected,
       count(*) FILTER (WHERE NOT header AND fields >= 5) AS valid,
       count(*) FILTER (WHERE value = '') AS blank
FROM both_inputs GROUP BY input, path
