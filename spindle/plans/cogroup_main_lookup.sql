-- One row per key of either input with each side's sorted values.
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
m AS (SELECT key, list(val ORDER BY val) AS vals FROM main_kv GROUP BY key),
l AS (SELECT key, list(val ORDER BY val) AS vals FROM lookup_kv GROUP BY key)
SELECT coalesce(m.key, l.key) AS key,
       coalesce(m.vals, []::VARCHAR[]) AS main_vals,
       coalesce(l.vals, []::VARCHAR[]) AS lookup_vals
FROM m FULL OUTER JOIN l ON m.key = l.key
