SELECT t.id AS txn_id, t.reference_number,
       CASE WHEN l.txn_id IS NOT NULL AND t.anomaly_score IS NOT NULL THEN NULL
            WHEN l.txn_id IS NOT NULL THEN 'NOT_APPLIED'
            WHEN t.anomaly_score IS NOT NULL THEN 'NOT_LOGGED'
            WHEN q.txn_id IS NULL THEN 'NOT_QUEUED'
            WHEN q.processed THEN 'LOST'
            ELSE 'WAITING' END AS gap,
       q.first_queued_at
FROM transfers t
LEFT JOIN (SELECT DISTINCT txn_id FROM analysis_log) l ON l.txn_id = t.id
LEFT JOIN (SELECT txn_id, min(created_at) AS first_queued_at, bool_or(processed) AS processed
           FROM transfer_queue GROUP BY txn_id) q ON q.txn_id = t.id
