-- Main list length and rendered byte size of each enrichment row.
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
m AS (SELECT key, list(val) AS vals FROM main_kv GROUP BY key)
SELECT l.path, l.line_no, l.key, coalesce(len(m.vals), 0)::BIGINT AS main_count,
       octet_length(encode(l.key || ', [' || coalesce(array_to_string(m.vals, ', '), '') || '],' || l.val))::BIGINT
           AS row_bytes
FROM lookup_kv l LEFT JOIN m ON l.key = m.key
