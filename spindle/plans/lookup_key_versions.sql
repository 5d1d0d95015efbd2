-- Keys with two or more valid lookup lines and their distinct values.
WITH parsed_lookup AS (
    SELECT path, line_no, value, starts_with(value, 'key') AS header,
           string_split(regexp_replace(value, ',+$', ''), ',') AS t,
           CASE WHEN value = '' THEN 1 WHEN regexp_replace(value, ',+$', '') = '' THEN 0
                ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS fields
    FROM lookup_text
),
lookup_kv AS (
    SELECT path, line_no, t[1] AS key, array_to_string(t[2:5], ',') AS val
    FROM parsed_lookup WHERE NOT header AND fields >= 5
)
SELECT key, count(*) AS lookup_lines, list(DISTINCT val ORDER BY val) AS vals
FROM lookup_kv GROUP BY key HAVING count(*) >= 2
