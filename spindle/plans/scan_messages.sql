-- Valid scan lines as topic messages: the asset id as key, the line's event encoded as value.
WITH parsed AS (
    SELECT path, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS t
    FROM main_text WHERE NOT starts_with(value, 'key')
),
strings AS (
    SELECT path, line_no, t[1] AS key, [t[4], t[2], t[3], '', ''] AS fields FROM parsed WHERE len(t) >= 5
),
prefixed AS (  -- each string after the zigzag varint of its byte length, in hexadecimal
    SELECT path, line_no, key, list_transform(fields, lambda s:
               CASE WHEN strlen(s) < 64 THEN printf('%02X', 2 * strlen(s))
                    WHEN strlen(s) < 8192 THEN printf('%02X%02X', (2 * strlen(s)) % 128 + 128, (2 * strlen(s)) // 128)
                    ELSE printf('%02X%02X%02X', (2 * strlen(s)) % 128 + 128, (2 * strlen(s)) // 128 % 128 + 128,
                                (2 * strlen(s)) // 16384) END || hex(encode(s))) AS parts
    FROM strings
)
SELECT path, line_no, encode(key) AS key, unhex(array_to_string(parts, '')) AS value FROM prefixed
