-- Latest analysis per transfer and latest freeze per sender, joined without multiplying rows.
WITH a AS (
  SELECT txn_id, arg_max(id, (analyzed_at, id)) AS analysis_id, arg_max(is_fraud, (analyzed_at, id)) AS is_fraud,
         arg_max(anomaly_score, (analyzed_at, id)) AS anomaly_score, arg_max(decision, (analyzed_at, id)) AS decision
  FROM analysis_log GROUP BY txn_id
), fz AS (
  SELECT l.sender_id AS user_id, l.id AS analysis_id, l.analyzed_at AS frozen_at,
    CASE WHEN (SELECT min(c."at") FROM account_commands c WHERE c.command = 'WALLET_UNFREEZE' AND c.user_id = l.sender_id
               AND c."at" >= l.analyzed_at AND c."at" < l.analyzed_at + INTERVAL 72 HOUR) IS NOT NULL THEN 'REVERSED'
         WHEN l.analyzed_at + INTERVAL 72 HOUR <= TIMESTAMP '2025-03-30 12:00:00' THEN 'EXPIRED' ELSE 'ACTIVE' END AS status
  FROM analysis_log l WHERE NOT (CAST(l.anomaly_score AS VARCHAR) LIKE '%nan') AND l.anomaly_score >= 85
), f AS (SELECT user_id, arg_max(status, (frozen_at, analysis_id)) AS freeze_status FROM fz GROUP BY user_id)
SELECT t.id AS txn_id, t.reference_number, u.full_name AS sender_name, r.name AS recipient_name, a.analysis_id, a.is_fraud,
  a.anomaly_score, a.decision,
  CASE WHEN a.txn_id IS NULL THEN NULL WHEN CAST(a.anomaly_score AS VARCHAR) LIKE '%nan' THEN 'LOW'
       WHEN a.anomaly_score >= 85 THEN 'CRITICAL' WHEN a.anomaly_score >= 65 THEN 'HIGH'
       WHEN a.anomaly_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
  f.freeze_status
FROM transfers t LEFT JOIN users u ON u.id = t.sender_id LEFT JOIN recipients r ON r.id = t.recipient_id
LEFT JOIN a ON a.txn_id = t.id LEFT JOIN f ON f.user_id = t.sender_id
