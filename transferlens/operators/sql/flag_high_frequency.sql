-- Sender's transfers in [t - 24 h, t], by brute-force self-join.
SELECT t.id AS txn_id, count(*) AS count_24h, count(*) >= 6 AS hit
FROM transfers t
JOIN transfers o
  ON o.sender_id = t.sender_id
 AND o.created_at BETWEEN t.created_at - INTERVAL 24 HOUR AND t.created_at
GROUP BY t.id
