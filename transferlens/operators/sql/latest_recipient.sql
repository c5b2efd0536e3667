SELECT sender_id, account_number, max(id) AS id, arg_max(name, id) AS name, arg_max(bank_name, id) AS bank_name,
       arg_max(currency, id) AS currency, arg_max(created_at, id) AS created_at
FROM recipients GROUP BY sender_id, account_number
