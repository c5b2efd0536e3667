SELECT id AS txn_id, status, status IN ('FAILED', 'SUSPICIOUS') AS is_risk,
  CASE status WHEN 'FUNDED' THEN ['PROCESSING', 'COMPLETED'] WHEN 'PROCESSING' THEN ['COMPLETED', 'FAILED']
              WHEN 'SUSPICIOUS' THEN ['PROCESSING', 'FAILED'] ELSE []::VARCHAR[] END AS next_statuses
FROM transfers
