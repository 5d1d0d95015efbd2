-- Runs of successive deliveries that hold an asset's inventory line.
WITH days AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS number, lead(as_of) OVER (ORDER BY as_of) AS next_as_of
    FROM (SELECT DISTINCT as_of FROM inventory_days)
),
parsed AS (
    SELECT as_of, value, string_split(regexp_replace(value, ',+$', ''), ',') AS t
    FROM inventory_days WHERE NOT starts_with(value, 'key')
),
held AS (
    SELECT DISTINCT t[1] AS key, array_to_string(t[2:5], ',') AS val, as_of FROM parsed WHERE len(t) >= 5
),
runs AS (
    SELECT key, val, as_of, next_as_of,
           number - row_number() OVER (PARTITION BY key, val ORDER BY number) AS run
    FROM held JOIN days USING (as_of)
)
SELECT key, val, min(as_of) AS valid_from, nullif(max(coalesce(next_as_of, DATE '9999-12-31')), DATE '9999-12-31') AS valid_to
FROM runs GROUP BY key, val, run
