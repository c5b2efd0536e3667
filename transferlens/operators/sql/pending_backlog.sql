SELECT id AS queue_id, txn_id AS id, reference_number, sender_id, recipient_id, source_currency, target_currency,
       source_amount, target_amount, exchange_rate, fee, status, created_at
FROM transfer_queue WHERE NOT processed ORDER BY created_at, queue_id
