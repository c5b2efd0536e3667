SELECT CAST(row_number() OVER (ORDER BY t.anomaly_score DESC, t.id DESC) AS INTEGER) AS rank, t.id AS txn_id,
       u.full_name AS sender_name, t.anomaly_score, t.status, t.created_at
FROM transfers t LEFT JOIN users u ON u.id = t.sender_id
WHERE t.created_at >= TIMESTAMP '2025-03-24 00:00:00' AND t.created_at <= TIMESTAMP '2025-03-30 12:00:00'
  AND t.anomaly_score IS NOT NULL AND NOT (CAST(t.anomaly_score AS VARCHAR) LIKE '%nan')
ORDER BY t.anomaly_score DESC, t.id DESC LIMIT 5
