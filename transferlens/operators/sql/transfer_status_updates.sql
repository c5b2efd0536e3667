-- Last valid status; each verdict field the last non-null among valid updates.
WITH v AS (
  SELECT s.* FROM status_updates s JOIN transfers t ON t.id = s.txn_id
  WHERE upper(s.status_value) IN ('PENDING','FUNDED','PROCESSING','COMPLETED','CANCELLED','FAILED','SUSPICIOUS')
), last_status AS (
  SELECT txn_id, arg_max(upper(status_value), ("at", seq, update_id)) AS st, arg_max("at", ("at", seq, update_id)) AS upd FROM v GROUP BY txn_id
), f AS (
  SELECT txn_id,
    arg_max(anomaly_score, ("at", seq, update_id)) FILTER (WHERE anomaly_score IS NOT NULL) AS a,
    arg_max(velocity_flags, ("at", seq, update_id)) FILTER (WHERE velocity_flags IS NOT NULL) AS vf,
    arg_max(fraud_explanation, ("at", seq, update_id)) FILTER (WHERE fraud_explanation IS NOT NULL) AS fe,
    arg_max(fraud_evidence, ("at", seq, update_id)) FILTER (WHERE fraud_evidence IS NOT NULL) AS ev
  FROM v GROUP BY txn_id
)
SELECT t.id, coalesce(l.st, t.status) AS status, coalesce(f.a, t.anomaly_score) AS anomaly_score,
  coalesce(f.vf, t.velocity_flags) AS velocity_flags, coalesce(f.fe, t.fraud_explanation) AS fraud_explanation,
  coalesce(f.ev, t.fraud_evidence) AS fraud_evidence, coalesce(l.upd, t.updated_at) AS updated_at
FROM transfers t LEFT JOIN last_status l ON l.txn_id = t.id LEFT JOIN f ON f.txn_id = t.id
