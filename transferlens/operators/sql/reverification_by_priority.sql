WITH e AS (
  SELECT 'VERDICT' AS source, id AS source_id, sender_id AS user_id, anomaly_score, analyzed_at AS queued_at
  FROM analysis_log WHERE NOT (CAST(anomaly_score AS VARCHAR) LIKE '%nan') AND anomaly_score >= 85
  UNION ALL
  SELECT DISTINCT ON (command_id) 'RESET', command_id, user_id, CAST(NULL AS DOUBLE), "at"
  FROM account_commands WHERE command = 'KYC_RESET' AND user_id IS NOT NULL
), s AS (SELECT DISTINCT ON (command_id) user_id, "at" FROM account_commands WHERE command = 'KYC_SUBMIT' AND user_id IS NOT NULL),
p AS (
  SELECT e.source, e.source_id, e.user_id, e.queued_at,
    CASE WHEN e.anomaly_score >= 95 THEN 'URGENT' WHEN e.anomaly_score >= 85 THEN 'HIGH' ELSE 'NORMAL' END AS priority,
    CASE WHEN min(s."at") IS NOT NULL THEN 'PROCESSED' ELSE 'PENDING' END AS status
  FROM e LEFT JOIN s ON s.user_id = e.user_id AND s."at" > e.queued_at AND s."at" <= TIMESTAMP '2025-03-30 12:00:00'
  GROUP BY e.source, e.source_id, e.user_id, e.queued_at, e.anomaly_score
)
SELECT row_number() OVER (ORDER BY CASE priority WHEN 'URGENT' THEN 0 WHEN 'HIGH' THEN 1 ELSE 2 END, queued_at, source, source_id) AS rank,
  p.source, p.source_id, p.user_id, u.full_name, p.priority, p.status, p.queued_at
FROM p LEFT JOIN users u ON u.id = p.user_id
