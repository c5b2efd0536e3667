-- Money owed to payees: every amount is added at creation and taken off at completion, and summed up to each moment.
WITH owing AS (
  SELECT target_currency, created_at, CASE WHEN status = 'COMPLETED' THEN updated_at END AS ends,
         CASE WHEN regexp_matches(target_amount::VARCHAR, 'nan|inf') THEN 0
              ELSE round(printf('%.2f', target_amount)::DOUBLE * 100)::BIGINT END AS c
  FROM transfers
  WHERE status IN ('FUNDED', 'PROCESSING') OR (status = 'COMPLETED' AND updated_at > created_at)
), days AS (
  SELECT unnest(generate_series(min(created_at)::DATE::TIMESTAMP, max(created_at)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM transfers
), changes AS (
  SELECT target_currency, created_at AS t, c FROM owing
  UNION ALL SELECT target_currency, ends, -c FROM owing WHERE ends IS NOT NULL
  UNION ALL SELECT target_currency, d, 0 FROM (SELECT DISTINCT target_currency FROM owing), days
), totals AS (
  SELECT target_currency, t, sum(c) OVER (PARTITION BY target_currency ORDER BY t) AS total FROM changes
)
SELECT target_currency, t::DATE AS day, max(total)::BIGINT AS peak_cents, arg_max(total, t)::BIGINT AS closing_cents
FROM totals WHERE t::DATE <= (SELECT max(d) FROM days) GROUP BY ALL
