SELECT CAST(row_number() OVER (ORDER BY analyzed_at DESC, id DESC) AS INTEGER) AS rank, id, txn_id, is_fraud, fraud_type,
       anomaly_score, decision, analyzed_at
FROM analysis_log ORDER BY analyzed_at DESC, id DESC LIMIT 50
