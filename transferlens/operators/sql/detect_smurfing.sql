-- Sub-limit transfers (under 500) of the sender in [t - 24 h, t], in cents.
WITH b AS (SELECT id, sender_id, created_at, CAST(round(source_amount * 100) AS BIGINT) AS cents FROM transfers)
SELECT t.id AS txn_id,
       count(*) FILTER (WHERE o.cents < 50000) AS under_count,
       coalesce(sum(o.cents) FILTER (WHERE o.cents < 50000), 0) / 100.0 AS under_sum,
       count(*) FILTER (WHERE o.cents >= 45000 AND o.cents < 50000) AS near_limit_count,
       t.cents < 50000 AND count(*) FILTER (WHERE o.cents < 50000) >= 3
         AND coalesce(sum(o.cents) FILTER (WHERE o.cents < 50000), 0) >= 100000 AS hit
FROM b t JOIN b o ON o.sender_id = t.sender_id AND o.created_at BETWEEN t.created_at - INTERVAL 24 HOUR AND t.created_at
GROUP BY t.id, t.cents
