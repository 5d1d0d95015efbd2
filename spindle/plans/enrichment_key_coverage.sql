-- Valid line counts per key on each side, and which sides have the key.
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
m AS (SELECT key, count(*) AS n FROM main_kv GROUP BY key),
l AS (SELECT key, count(*) AS n FROM lookup_kv GROUP BY key)
SELECT coalesce(m.key, l.key) AS key, coalesce(m.n, 0) AS main_lines, coalesce(l.n, 0) AS lookup_lines,
       CASE WHEN m.n > 0 AND l.n > 0 THEN 'both' WHEN m.n > 0 THEN 'main_only' ELSE 'lookup_only' END AS coverage
FROM m FULL OUTER JOIN l ON m.key = l.key
