-- One alert per event that rules in force at its time match.
WITH {decoded_events},
fields AS (
    UNPIVOT (SELECT key, value, ts, "partition", "offset", event_type, event_type AS t, action_file_name, action_file_md5,
                    action_register_key_name, action_register_data FROM events)
    ON event_type, action_file_name, action_file_md5, action_register_key_name, action_register_data
    INTO NAME field VALUE v
),
hits AS (
    SELECT f.*, r.indicator_id, x.severity
    FROM fields f JOIN ioc_patterns r ON r.event_type = f.t AND r.field = f.field
         LEFT JOIN ioc_rule_terms x USING (indicator_id)
    WHERE f.v LIKE replace(r.pattern, chr(1), '') ESCAPE chr(1)
      AND r.added_at <= f.ts AND (x.expires_at IS NULL OR f.ts < x.expires_at)
)
SELECT min(struct_pack(p := "partition", o := "offset")).p AS "partition", min(struct_pack(p := "partition", o := "offset")).o AS "offset",
       ts AS "timestamp", max(severity) AS severity, list_sort(list(DISTINCT indicator_id)) AS indicator_ids
FROM hits GROUP BY key, value, ts
