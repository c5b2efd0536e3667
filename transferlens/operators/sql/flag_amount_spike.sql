-- Previous 19 transfers of the sender in (created_at, id) order, amounts in cents.
WITH b AS (
  SELECT id, sender_id, CAST(round(source_amount * 100) AS BIGINT) AS cents,
         row_number() OVER (PARTITION BY sender_id ORDER BY created_at, id) AS rn
  FROM transfers
)
SELECT t.id AS txn_id,
       count(p.id) AS prior_count,
       CASE WHEN count(p.id) > 0 THEN sum(p.cents) / count(p.id) / 100.0 END AS prior_mean,
       coalesce(count(p.id) >= 3 AND t.cents * count(p.id) >= 3 * sum(p.cents), false) AS hit
FROM b t
LEFT JOIN b p ON p.sender_id = t.sender_id AND p.rn BETWEEN t.rn - 19 AND t.rn - 1
GROUP BY t.id, t.cents
