-- Per hash on two or more assets: how many, and the hour from an arrival on in which most first reported it.
WITH {decoded_events},
arrivals AS (
    SELECT action_file_md5, key, epoch_us(min(ts)) AS us, min(ts) AS ts FROM events
    WHERE key IS NOT NULL AND action_file_md5 <> '' GROUP BY ALL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY action_file_md5 ORDER BY us RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n
    FROM arrivals
)
SELECT action_file_md5, count(*) AS hosts, max(n) AS peak_hosts,
       min(ts) FILTER (n = most) AS peak_from
FROM (SELECT *, max(n) OVER (PARTITION BY action_file_md5) AS most FROM counted)
GROUP BY action_file_md5 HAVING count(*) > 1
