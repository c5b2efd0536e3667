SELECT a.sender_id, u.full_name, count(DISTINCT a.txn_id) AS fraud_count, max(a.analyzed_at) AS last_flagged_at
FROM analysis_log a LEFT JOIN users u ON u.id = a.sender_id
WHERE a.is_fraud GROUP BY a.sender_id, u.full_name HAVING count(DISTINCT a.txn_id) > 1
