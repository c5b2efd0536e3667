-- Prior 19 transfers plus first-time payee: a spike to a new payee or more than 10 times the mean.
WITH b AS (
  SELECT id, sender_id, recipient_id, created_at, CAST(round(source_amount * 100) AS BIGINT) AS cents,
         row_number() OVER (PARTITION BY sender_id ORDER BY created_at, id) AS rn,
         row_number() OVER (PARTITION BY sender_id, recipient_id ORDER BY created_at, id) = 1 AS first_time
  FROM transfers
), p AS (
  SELECT t.id, t.cents, t.first_time, count(p.id) AS prior_count, sum(p.cents) AS prior_cents
  FROM b t LEFT JOIN b p ON p.sender_id = t.sender_id AND p.rn BETWEEN t.rn - 19 AND t.rn - 1
  GROUP BY t.id, t.cents, t.first_time
)
SELECT id AS txn_id, prior_count, first_time,
       coalesce(prior_count >= 3 AND ((first_time AND cents * prior_count >= 3 * prior_cents)
                                      OR cents * prior_count > 10 * prior_cents), false) AS hit
FROM p
