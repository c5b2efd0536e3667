-- Payments of 1.00 to 5.00 to the same payee in [t - 24 h, t).
WITH b AS (SELECT id, sender_id, recipient_id, created_at, CAST(round(source_amount * 100) AS BIGINT) AS cents FROM transfers)
SELECT t.id AS txn_id, count(o.id) AS probe_count, t.cents >= 10000 AND count(o.id) >= 1 AS hit
FROM b t LEFT JOIN b o
  ON o.sender_id = t.sender_id AND o.recipient_id = t.recipient_id
 AND o.created_at >= t.created_at - INTERVAL 24 HOUR AND o.created_at < t.created_at
 AND o.cents BETWEEN 100 AND 500
GROUP BY t.id, t.cents
