SELECT id AS txn_id, reference_number, sender_id, source_amount, status, created_at FROM transfers t
WHERE NOT EXISTS (SELECT 1 FROM transfer_queue q WHERE q.reference_number = t.reference_number)
