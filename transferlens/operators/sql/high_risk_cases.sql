SELECT id, txn_id, sender_id, is_fraud, anomaly_score,
  CASE WHEN (CAST(anomaly_score AS VARCHAR) LIKE '%nan') THEN 'LOW' WHEN anomaly_score >= 85 THEN 'CRITICAL' WHEN anomaly_score >= 65 THEN 'HIGH'
       WHEN anomaly_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier, analyzed_at
FROM analysis_log WHERE (NOT (CAST(anomaly_score AS VARCHAR) LIKE '%nan') AND anomaly_score >= 80) OR is_fraud
