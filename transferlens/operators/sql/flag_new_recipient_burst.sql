-- First-time transfers, new payees in 24 hours and payees saved within 10 minutes.
WITH f AS (
  SELECT t.id, t.sender_id, t.created_at,
         NOT EXISTS (
           SELECT 1 FROM transfers e
           WHERE e.sender_id = t.sender_id AND e.recipient_id = t.recipient_id
             AND (e.created_at < t.created_at OR (e.created_at = t.created_at AND e.id < t.id))
         ) AS first_time,
         coalesce(r.created_at BETWEEN t.created_at - INTERVAL 10 MINUTE AND t.created_at, false) AS fresh_payee
  FROM transfers t LEFT JOIN recipients r ON r.id = t.recipient_id
)
SELECT f.id AS txn_id, f.first_time,
       (SELECT count(*) FROM f g
         WHERE g.sender_id = f.sender_id AND g.first_time
           AND g.created_at BETWEEN f.created_at - INTERVAL 24 HOUR AND f.created_at) AS new_in_24h,
       f.fresh_payee,
       f.fresh_payee OR (f.first_time AND (SELECT count(*) FROM f g
         WHERE g.sender_id = f.sender_id AND g.first_time
           AND g.created_at BETWEEN f.created_at - INTERVAL 24 HOUR AND f.created_at) >= 2) AS hit
FROM f
