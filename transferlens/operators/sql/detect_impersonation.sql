-- Distinct senders paying the account in [t - 7 days, t]; distinct normalised names saved by t.
WITH acc AS (
  SELECT id, bank_name || chr(1) || regexp_replace(account_number, '[\s\pZ]', '', 'g') AS acct,
         lower(trim(regexp_replace(name, '[\s\pZ]+', ' ', 'g'))) AS nname, created_at
  FROM recipients
), a AS (
  SELECT t.id, t.sender_id, t.created_at, acc.acct
  FROM transfers t LEFT JOIN acc ON acc.id = t.recipient_id
), s AS (
  SELECT t.id, count(DISTINCT o.sender_id) AS senders_7d
  FROM a t LEFT JOIN a o
    ON o.acct = t.acct AND o.created_at BETWEEN t.created_at - INTERVAL 7 DAY AND t.created_at
  GROUP BY t.id
), n AS (
  SELECT t.id, count(DISTINCT acc.nname) AS names_by_t
  FROM a t LEFT JOIN acc ON acc.acct = t.acct AND acc.created_at <= t.created_at
  GROUP BY t.id
)
SELECT s.id AS txn_id, s.senders_7d, n.names_by_t, s.senders_7d >= 3 OR n.names_by_t >= 2 AS hit
FROM s JOIN n USING (id)
