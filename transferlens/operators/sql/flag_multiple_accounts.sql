-- Distinct (bank, account number without white space) paid by the sender in [t - 24 h, t].
WITH a AS (
  SELECT t.id, t.sender_id, t.created_at,
         CASE WHEN r.id IS NOT NULL THEN r.bank_name || chr(1) || regexp_replace(r.account_number, '[\s\pZ]', '', 'g') END AS acct
  FROM transfers t LEFT JOIN recipients r ON r.id = t.recipient_id
)
SELECT t.id AS txn_id, count(DISTINCT o.acct) AS accounts_24h, count(DISTINCT o.acct) >= 4 AS hit
FROM a t JOIN a o
  ON o.sender_id = t.sender_id AND o.created_at BETWEEN t.created_at - INTERVAL 24 HOUR AND t.created_at
GROUP BY t.id
