-- The rendered enrichment: one row per valid lookup line.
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
g AS (SELECT key, string_agg(val, ', ' ORDER BY val) AS vs FROM main_kv GROUP BY key)
SELECT l.key || ', [' || coalesce(g.vs, '') || '],' || l.val AS "row"
FROM lookup_kv l LEFT JOIN g ON l.key = g.key
