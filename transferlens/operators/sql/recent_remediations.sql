SELECT row_number() OVER (ORDER BY a.analyzed_at DESC, a.id DESC) AS rank, a.id AS analysis_id, a.txn_id, u.full_name AS sender_name,
  'REMEDIATION_' || CASE WHEN CAST(a.anomaly_score AS VARCHAR) LIKE '%nan' THEN 'LOW' WHEN a.anomaly_score >= 85 THEN 'CRITICAL'
    WHEN a.anomaly_score >= 65 THEN 'HIGH' WHEN a.anomaly_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS action_type,
  CASE WHEN CAST(a.anomaly_score AS VARCHAR) LIKE '%nan' THEN 'LOW' WHEN a.anomaly_score >= 85 THEN 'CRITICAL'
    WHEN a.anomaly_score >= 65 THEN 'HIGH' WHEN a.anomaly_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
  a.analyzed_at AS executed_at
FROM analysis_log a LEFT JOIN users u ON u.id = a.sender_id
WHERE a.analyzed_at > TIMESTAMP '2025-03-30 12:00:00' - INTERVAL 7 DAY AND a.analyzed_at <= TIMESTAMP '2025-03-30 12:00:00'
