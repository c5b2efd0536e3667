SELECT CAST(analyzed_at AS DATE) AS day, decision,
  CASE WHEN (CAST(anomaly_score AS VARCHAR) LIKE '%nan') THEN 'LOW' WHEN anomaly_score >= 85 THEN 'CRITICAL' WHEN anomaly_score >= 65 THEN 'HIGH'
       WHEN anomaly_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
  count(*) AS analyses, count(DISTINCT txn_id) AS transfers, count(*) FILTER (WHERE is_fraud) AS fraud,
  avg(anomaly_score) FILTER (WHERE NOT (CAST(anomaly_score AS VARCHAR) LIKE '%nan')) AS mean_score
FROM analysis_log GROUP BY ALL
