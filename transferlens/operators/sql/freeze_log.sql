-- A 72-hour freeze per critical analysis, reversed by the first unfreeze inside it.
WITH f AS (
  SELECT id AS analysis_id, sender_id AS user_id, txn_id,
    'Auto-frozen: ' || fraud_type || ' detected (score: ' || printf('%.1f', anomaly_score) || ')' AS reason,
    fraud_type, anomaly_score, analyzed_at AS frozen_at, analyzed_at + INTERVAL 72 HOUR AS expires_at
  FROM analysis_log WHERE NOT (CAST(anomaly_score AS VARCHAR) LIKE '%nan') AND anomaly_score >= 85
), u AS (SELECT DISTINCT ON (command_id) user_id, "at" FROM account_commands WHERE command = 'WALLET_UNFREEZE'),
m AS (
  SELECT f.analysis_id, min(u."at") AS unfrozen_at
  FROM f LEFT JOIN u ON u.user_id = f.user_id AND u."at" >= f.frozen_at AND u."at" < f.expires_at
  GROUP BY f.analysis_id
)
SELECT f.analysis_id, f.user_id, f.txn_id, f.reason, f.fraud_type, f.anomaly_score, f.frozen_at, 72 AS freeze_duration_hours,
  f.expires_at, m.unfrozen_at, CASE WHEN m.unfrozen_at IS NOT NULL THEN 'admin' END AS unfrozen_by,
  CASE WHEN m.unfrozen_at IS NOT NULL THEN 'REVERSED' WHEN f.expires_at <= TIMESTAMP '2025-03-30 12:00:00' THEN 'EXPIRED' ELSE 'ACTIVE' END AS status
FROM f JOIN m USING (analysis_id)
