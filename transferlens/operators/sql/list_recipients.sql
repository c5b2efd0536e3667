SELECT sender_id, row_number() OVER (PARTITION BY sender_id ORDER BY id) AS rank, id, name, account_number, currency FROM recipients
