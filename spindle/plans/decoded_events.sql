msg AS (
    SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS ts,
           hex(value) AS h, coalesce(octet_length(value), 0) AS n
    FROM action_topic
),
s1b AS (
    SELECT *, CASE WHEN 0 < n THEN ('0x' || substr(h, 2 * (0) + 1, 2))::INTEGER END AS a1, CASE WHEN 0 + 1 < n THEN ('0x' || substr(h, 2 * (0 + 1) + 1, 2))::INTEGER END AS b1,
           CASE WHEN 0 + 2 < n THEN ('0x' || substr(h, 2 * (0 + 2) + 1, 2))::INTEGER END AS c1, CASE WHEN 0 + 3 < n THEN ('0x' || substr(h, 2 * (0 + 3) + 1, 2))::INTEGER END AS d1
    FROM msg
),
s1v AS (
    SELECT *,
           CASE WHEN a1 < 128 THEN 1 WHEN b1 < 128 THEN 2 WHEN c1 < 128 THEN 3 WHEN d1 < 128 THEN 4 END AS hdr1,
           CASE WHEN a1 < 128 THEN a1
                WHEN b1 < 128 THEN (a1 & 127) | (b1 << 7)
                WHEN c1 < 128 THEN (a1 & 127) | ((b1 & 127) << 7) | (c1 << 14)
                WHEN d1 < 128 THEN (a1 & 127) | ((b1 & 127) << 7) | ((c1 & 127) << 14) | (d1 << 21)
           END AS z1
    FROM s1b
),
s1 AS (
    SELECT *,
           coalesce((value IS NOT NULL AND n > 0) AND z1 IS NOT NULL AND z1 % 2 = 0 AND 0 + hdr1 + z1 // 2 <= n, false) AS ok1x,
           0 + coalesce(hdr1, 0) + coalesce(z1 // 2, 0) AS p1
    FROM s1v
),
t1 AS (
    SELECT *, CASE WHEN ok1x THEN try(decode(unhex(substr(h, 2 * (0 + hdr1) + 1, z1)))) END AS f1,
           ok1x AND (z1 = 0 OR try(decode(unhex(substr(h, 2 * (0 + hdr1) + 1, z1)))) IS NOT NULL) AS ok1
    FROM s1
),
s2b AS (
    SELECT *, CASE WHEN p1 < n THEN ('0x' || substr(h, 2 * (p1) + 1, 2))::INTEGER END AS a2, CASE WHEN p1 + 1 < n THEN ('0x' || substr(h, 2 * (p1 + 1) + 1, 2))::INTEGER END AS b2,
           CASE WHEN p1 + 2 < n THEN ('0x' || substr(h, 2 * (p1 + 2) + 1, 2))::INTEGER END AS c2, CASE WHEN p1 + 3 < n THEN ('0x' || substr(h, 2 * (p1 + 3) + 1, 2))::INTEGER END AS d2
    FROM t1
),
s2v AS (
    SELECT *,
           CASE WHEN a2 < 128 THEN 1 WHEN b2 < 128 THEN 2 WHEN c2 < 128 THEN 3 WHEN d2 < 128 THEN 4 END AS hdr2,
           CASE WHEN a2 < 128 THEN a2
                WHEN b2 < 128 THEN (a2 & 127) | (b2 << 7)
                WHEN c2 < 128 THEN (a2 & 127) | ((b2 & 127) << 7) | (c2 << 14)
                WHEN d2 < 128 THEN (a2 & 127) | ((b2 & 127) << 7) | ((c2 & 127) << 14) | (d2 << 21)
           END AS z2
    FROM s2b
),
s2 AS (
    SELECT *,
           coalesce(ok1 AND z2 IS NOT NULL AND z2 % 2 = 0 AND p1 + hdr2 + z2 // 2 <= n, false) AS ok2x,
           p1 + coalesce(hdr2, 0) + coalesce(z2 // 2, 0) AS p2
    FROM s2v
),
t2 AS (
    SELECT *, CASE WHEN ok2x THEN try(decode(unhex(substr(h, 2 * (p1 + hdr2) + 1, z2)))) END AS f2,
           ok2x AND (z2 = 0 OR try(decode(unhex(substr(h, 2 * (p1 + hdr2) + 1, z2)))) IS NOT NULL) AS ok2
    FROM s2
),
s3b AS (
    SELECT *, CASE WHEN p2 < n THEN ('0x' || substr(h, 2 * (p2) + 1, 2))::INTEGER END AS a3, CASE WHEN p2 + 1 < n THEN ('0x' || substr(h, 2 * (p2 + 1) + 1, 2))::INTEGER END AS b3,
           CASE WHEN p2 + 2 < n THEN ('0x' || substr(h, 2 * (p2 + 2) + 1, 2))::INTEGER END AS c3, CASE WHEN p2 + 3 < n THEN ('0x' || substr(h, 2 * (p2 + 3) + 1, 2))::INTEGER END AS d3
    FROM t2
),
s3v AS (
    SELECT *,
           CASE WHEN a3 < 128 THEN 1 WHEN b3 < 128 THEN 2 WHEN c3 < 128 THEN 3 WHEN d3 < 128 THEN 4 END AS hdr3,
           CASE WHEN a3 < 128 THEN a3
                WHEN b3 < 128 THEN (a3 & 127) | (b3 << 7)
                WHEN c3 < 128 THEN (a3 & 127) | ((b3 & 127) << 7) | (c3 << 14)
                WHEN d3 < 128 THEN (a3 & 127) | ((b3 & 127) << 7) | ((c3 & 127) << 14) | (d3 << 21)
           END AS z3
    FROM s3b
),
s3 AS (
    SELECT *,
           coalesce(ok2 AND z3 IS NOT NULL AND z3 % 2 = 0 AND p2 + hdr3 + z3 // 2 <= n, false) AS ok3x,
           p2 + coalesce(hdr3, 0) + coalesce(z3 // 2, 0) AS p3
    FROM s3v
),
t3 AS (
    SELECT *, CASE WHEN ok3x THEN try(decode(unhex(substr(h, 2 * (p2 + hdr3) + 1, z3)))) END AS f3,
           ok3x AND (z3 = 0 OR try(decode(unhex(substr(h, 2 * (p2 + hdr3) + 1, z3)))) IS NOT NULL) AS ok3
    FROM s3
),
s4b AS (
    SELECT *, CASE WHEN p3 < n THEN ('0x' || substr(h, 2 * (p3) + 1, 2))::INTEGER END AS a4, CASE WHEN p3 + 1 < n THEN ('0x' || substr(h, 2 * (p3 + 1) + 1, 2))::INTEGER END AS b4,
           CASE WHEN p3 + 2 < n THEN ('0x' || substr(h, 2 * (p3 + 2) + 1, 2))::INTEGER END AS c4, CASE WHEN p3 + 3 < n THEN ('0x' || substr(h, 2 * (p3 + 3) + 1, 2))::INTEGER END AS d4
    FROM t3
),
s4v AS (
    SELECT *,
           CASE WHEN a4 < 128 THEN 1 WHEN b4 < 128 THEN 2 WHEN c4 < 128 THEN 3 WHEN d4 < 128 THEN 4 END AS hdr4,
           CASE WHEN a4 < 128 THEN a4
                WHEN b4 < 128 THEN (a4 & 127) | (b4 << 7)
                WHEN c4 < 128 THEN (a4 & 127) | ((b4 & 127) << 7) | (c4 << 14)
                WHEN d4 < 128 THEN (a4 & 127) | ((b4 & 127) << 7) | ((c4 & 127) << 14) | (d4 << 21)
           END AS z4
    FROM s4b
),
s4 AS (
    SELECT *,
           coalesce(ok3 AND z4 IS NOT NULL AND z4 % 2 = 0 AND p3 + hdr4 + z4 // 2 <= n, false) AS ok4x,
           p3 + coalesce(hdr4, 0) + coalesce(z4 // 2, 0) AS p4
    FROM s4v
),
t4 AS (
    SELECT *, CASE WHEN ok4x THEN try(decode(unhex(substr(h, 2 * (p3 + hdr4) + 1, z4)))) END AS f4,
           ok4x AND (z4 = 0 OR try(decode(unhex(substr(h, 2 * (p3 + hdr4) + 1, z4)))) IS NOT NULL) AS ok4
    FROM s4
),
s5b AS (
    SELECT *, CASE WHEN p4 < n THEN ('0x' || substr(h, 2 * (p4) + 1, 2))::INTEGER END AS a5, CASE WHEN p4 + 1 < n THEN ('0x' || substr(h, 2 * (p4 + 1) + 1, 2))::INTEGER END AS b5,
           CASE WHEN p4 + 2 < n THEN ('0x' || substr(h, 2 * (p4 + 2) + 1, 2))::INTEGER END AS c5, CASE WHEN p4 + 3 < n THEN ('0x' || substr(h, 2 * (p4 + 3) + 1, 2))::INTEGER END AS d5
    FROM t4
),
s5v AS (
    SELECT *,
           CASE WHEN a5 < 128 THEN 1 WHEN b5 < 128 THEN 2 WHEN c5 < 128 THEN 3 WHEN d5 < 128 THEN 4 END AS hdr5,
           CASE WHEN a5 < 128 THEN a5
                WHEN b5 < 128 THEN (a5 & 127) | (b5 << 7)
                WHEN c5 < 128 THEN (a5 & 127) | ((b5 & 127) << 7) | (c5 << 14)
                WHEN d5 < 128 THEN (a5 & 127) | ((b5 & 127) << 7) | ((c5 & 127) << 14) | (d5 << 21)
           END AS z5
    FROM s5b
),
s5 AS (
    SELECT *,
           coalesce(ok4 AND z5 IS NOT NULL AND z5 % 2 = 0 AND p4 + hdr5 + z5 // 2 <= n, false) AS ok5x,
           p4 + coalesce(hdr5, 0) + coalesce(z5 // 2, 0) AS p5
    FROM s5v
),
t5 AS (
    SELECT *, CASE WHEN ok5x THEN try(decode(unhex(substr(h, 2 * (p4 + hdr5) + 1, z5)))) END AS f5,
           ok5x AND (z5 = 0 OR try(decode(unhex(substr(h, 2 * (p4 + hdr5) + 1, z5)))) IS NOT NULL) AS ok5
    FROM s5
),
decoded AS (
    SELECT key, value, topic, "partition", "offset", ts,
           CASE WHEN value IS NULL THEN 'null' WHEN n = 0 THEN 'empty'
                WHEN ok5 AND p5 = n THEN NULL ELSE 'malformed' END AS reason,
           f1 AS event_type, f2 AS action_file_name, f3 AS action_file_md5,
           f4 AS action_register_key_name, f5 AS action_register_data
    FROM t5
),
events AS (SELECT * FROM decoded WHERE reason IS NULL)
