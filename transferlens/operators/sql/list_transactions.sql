SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank, id, reference_number, sender_id, source_amount, status, created_at
FROM transfers
