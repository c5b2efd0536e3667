-- Unusual hours, or the last three gaps of the sender evenly spaced within 10% of their mean.
WITH b AS (
  SELECT id, created_at, epoch_us(created_at) AS us,
         lag(epoch_us(created_at), 1) OVER w AS p1, lag(epoch_us(created_at), 2) OVER w AS p2,
         lag(epoch_us(created_at), 3) OVER w AS p3
  FROM transfers WINDOW w AS (PARTITION BY sender_id ORDER BY created_at, id)
), g AS (
  SELECT id, created_at, CAST(us - p1 AS DOUBLE) AS g1, CAST(p1 - p2 AS DOUBLE) AS g2, CAST(p2 - p3 AS DOUBLE) AS g3 FROM b
)
SELECT id AS txn_id,
       hour(created_at) >= 1 AND hour(created_at) < 5 AS unusual_hours,
       coalesce((g1 + g2 + g3) / 3 > 0 AND greatest(g1, g2, g3) - least(g1, g2, g3) <= 0.1 * (g1 + g2 + g3) / 3, false) AS even_spacing,
       (hour(created_at) >= 1 AND hour(created_at) < 5)
         OR coalesce((g1 + g2 + g3) / 3 > 0 AND greatest(g1, g2, g3) - least(g1, g2, g3) <= 0.1 * (g1 + g2 + g3) / 3, false) AS hit
FROM g
