-- The 20 keys with the most valid main lines.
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
),
c AS (SELECT key, count(*) AS main_lines FROM main_kv GROUP BY key),
r AS (SELECT row_number() OVER (ORDER BY main_lines DESC, key ASC)::INTEGER AS rank, key, main_lines,
             main_lines / (SELECT sum(main_lines) FROM c) AS share FROM c)
SELECT rank, key, main_lines, share FROM r WHERE rank <= 20
