SELECT row_number() OVER (ORDER BY t.created_at DESC, t.id DESC) AS rank, t.id AS txn_id, t.reference_number,
       u.full_name AS sender_name, t.anomaly_score, t.status, t.created_at
FROM transfers t LEFT JOIN users u ON u.id = t.sender_id
WHERE t.created_at > TIMESTAMP '2025-03-30 12:00:00' - INTERVAL 24 HOUR AND t.created_at <= TIMESTAMP '2025-03-30 12:00:00'
  AND NOT (CAST(t.anomaly_score AS VARCHAR) LIKE '%nan') AND t.anomaly_score > 80
