-- Enrichment rows that differ from those of the run before, per day and key.
WITH runs AS (
    SELECT day, row_number() OVER (ORDER BY day) AS run,
           (SELECT max(as_of) FROM inventory_days WHERE as_of <= day) AS as_of
    FROM (SELECT DISTINCT regexp_extract(path, '^scans/([^/]+)/', 1)::DATE AS day FROM main_text)
),
main_kv AS (
    SELECT regexp_extract(path, '^scans/([^/]+)/', 1)::DATE AS day, t[1] AS key, array_to_string(t[2:5], ',') AS val
    FROM (SELECT path, value, string_split(regexp_replace(value, ',+$', ''), ',') AS t FROM main_text)
    WHERE NOT starts_with(value, 'key') AND len(t) >= 5
),
inventory_kv AS (
    SELECT as_of, t[1] AS key, array_to_string(t[2:5], ',') AS val
    FROM (SELECT as_of, value, string_split(regexp_replace(value, ',+$', ''), ',') AS t FROM inventory_days)
    WHERE NOT starts_with(value, 'key') AND len(t) >= 5
),
lists AS (SELECT day, key, string_agg(val, ', ' ORDER BY val) AS vals FROM main_kv GROUP BY ALL),
enriched AS (
    SELECT run, i.key, list(i.key || ', [' || coalesce(vals, '') || '],' || i.val
                            ORDER BY i.key || ', [' || coalesce(vals, '') || '],' || i.val) AS r
    FROM runs JOIN inventory_kv i USING (as_of) LEFT JOIN lists l ON l.day = runs.day AND l.key = i.key
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(n.run, o.run + 1) AS run, coalesce(n.key, o.key) AS key, n.r AS new_rows, o.r AS old_rows
    FROM enriched n FULL JOIN enriched o ON n.run = o.run + 1 AND n.key = o.key
)
SELECT day, key, CASE WHEN old_rows IS NULL THEN 'appeared' WHEN new_rows IS NULL THEN 'disappeared' ELSE 'changed' END AS change,
       coalesce(new_rows, []) AS "rows"
FROM compared JOIN runs USING (run)
WHERE run > 1 AND new_rows IS DISTINCT FROM old_rows
