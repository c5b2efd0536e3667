SELECT id AS txn_id,
  coalesce(source_amount >= 1000 AND NOT (CAST(source_amount AS VARCHAR) LIKE '%nan'), false) AS is_fraud,
  CASE WHEN source_amount >= 1000 AND NOT (CAST(source_amount AS VARCHAR) LIKE '%nan') THEN 'Account Take Over' ELSE 'None' END AS fraud_type,
  CASE WHEN (CAST(source_amount AS VARCHAR) LIKE '%nan') OR source_amount IS NULL THEN 12.5 WHEN source_amount >= 1000 THEN 92.5
       WHEN source_amount >= 500 THEN 68.0 ELSE 12.5 END AS anomaly_score,
  CASE WHEN (CAST(source_amount AS VARCHAR) LIKE '%nan') OR source_amount IS NULL THEN ['NONE'] WHEN source_amount >= 1000 THEN ['AMOUNT_SPIKE', 'NEW_RECIPIENT_BURST']
       WHEN source_amount >= 500 THEN ['UNUSUAL_HOURS', 'AMOUNT_SPIKE'] ELSE ['NONE'] END AS velocity_flags
FROM transfers
