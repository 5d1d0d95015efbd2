-- Non-header scan line texts that occur on two or more rows.
SELECT value, count(*) AS copies, count(DISTINCT path) AS files
FROM main_text WHERE NOT starts_with(value, 'key')
GROUP BY value HAVING count(*) >= 2
