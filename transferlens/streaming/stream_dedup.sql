-- Both delivery paths merged: earliest delivery (pushed first on a tie) and all deliveries counted.
WITH d AS (
  SELECT id AS txn_id, reference_number, created_at AS t, 0 AS path, 0 AS seq FROM transfers
  UNION ALL
  SELECT txn_id, reference_number, created_at, 1, id FROM transfer_queue
)
SELECT txn_id, arg_min(reference_number, (t, path, seq)) AS reference_number, min(t) AS first_seen, count(*) AS deliveries
FROM d GROUP BY txn_id
