-- Time of day in [01:00, 05:00).
SELECT id AS txn_id, CAST(hour(created_at) AS INTEGER) AS hour,
       hour(created_at) >= 1 AND hour(created_at) < 5 AS hit
FROM transfers
