-- Keys that match only after trimming, lower-casing and dropping leading zeros.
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
both_sides AS (
    SELECT key, 1 AS m, 0 AS l FROM main_kv UNION ALL SELECT key, 0, 1 FROM lookup_kv
),
c AS (SELECT key, sum(m) AS m, sum(l) AS l FROM both_sides GROUP BY key),
n AS (
    SELECT key, m, l, lower(regexp_replace(key, '^[ \t]+|[ \t]+$', '', 'g')) AS trimmed FROM c
),
z AS (
    SELECT key, m, l,
           CASE WHEN regexp_replace(trimmed, '^0+', '') = '' AND trimmed <> '' THEN '0'
                ELSE regexp_replace(trimmed, '^0+', '') END AS norm_key
    FROM n
)
SELECT norm_key, list(key ORDER BY key) AS raw_keys, sum(m)::BIGINT AS main_lines, sum(l)::BIGINT AS lookup_lines
FROM z GROUP BY norm_key HAVING count(*) >= 2
