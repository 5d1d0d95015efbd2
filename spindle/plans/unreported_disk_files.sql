-- File hashes on an asset's disk that no readable message of the asset carries.
WITH {decoded_events},
parsed AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS t FROM main_text
    WHERE NOT starts_with(value, 'key') AND regexp_replace(value, ',+$', '') <> ''
),
disk AS (
    SELECT t[1] AS host_key, translate(t[3], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS file_md5, t[2] AS file_name
    FROM parsed WHERE len(t) >= 5 AND t[1] <> '' AND regexp_full_match(t[3], '[0-9a-fA-F]+')
),
reported AS (
    SELECT DISTINCT decode(key) AS host_key, translate(action_file_md5, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS file_md5 FROM events WHERE key IS NOT NULL
),
sent AS (SELECT decode(key) AS host_key, count(*) AS n FROM action_topic WHERE key IS NOT NULL GROUP BY 1)
SELECT host_key, file_md5, list_sort(list(DISTINCT file_name)) AS file_names, coalesce(any_value(n), 0) AS agent_messages
FROM disk ANTI JOIN reported USING (host_key, file_md5) LEFT JOIN sent USING (host_key)
GROUP BY host_key, file_md5
