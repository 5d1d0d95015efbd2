-- Days on which a file's set of hashes on an asset differs from that of its last sighting.
WITH parsed AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS t FROM main_text
    WHERE NOT starts_with(value, 'key') AND regexp_replace(value, ',+$', '') <> ''
),
seen AS (
    SELECT t[1] AS host_key, t[2] AS file_name, translate(t[3], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS hash,
           CASE WHEN regexp_full_match(t[5], '\d{4}-\d{2}-\d{2}') THEN try_strptime(t[5], '%Y-%m-%d')::DATE END AS seen_on
    FROM parsed WHERE len(t) >= 5 AND t[1] <> '' AND t[2] <> '' AND t[3] <> ''
),
days AS (
    SELECT host_key, file_name, seen_on, list_sort(list(DISTINCT hash)) AS hashes_now
    FROM seen WHERE seen_on IS NOT NULL GROUP BY ALL
),
compared AS (SELECT *, lag(hashes_now) OVER (PARTITION BY host_key, file_name ORDER BY seen_on) AS hashes_before FROM days)
SELECT host_key, file_name, seen_on, hashes_before, hashes_now FROM compared WHERE hashes_before <> hashes_now
