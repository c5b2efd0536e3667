-- Valid updates merged per upper-cased pair, last (at, seq) winning (new ids are open and not compared).
WITH u AS (
  SELECT upper(source_currency) AS s, upper(target_currency) AS t, * EXCLUDE (source_currency, target_currency) FROM rate_updates
  WHERE rate IS NOT NULL AND NOT (CAST(rate AS VARCHAR) LIKE '%nan') AND rate > 0
    AND fee_percentage IS NOT NULL AND NOT (CAST(fee_percentage AS VARCHAR) LIKE '%nan') AND fee_percentage >= 0 AND fee_percentage <= 1
), l AS (SELECT s, t, arg_max(rate, ("at", seq, update_id)) AS rate, arg_max(fee_percentage, ("at", seq, update_id)) AS fee,
             max("at") AS last_at, min("at") AS first_at FROM u GROUP BY s, t)
SELECT coalesce(e.source_currency, l.s) AS source_currency, coalesce(e.target_currency, l.t) AS target_currency,
  coalesce(l.rate, e.rate) AS rate, coalesce(l.fee, e.fee_percentage) AS fee_percentage,
  coalesce(e.created_at, l.first_at) AS created_at, coalesce(l.last_at, e.updated_at) AS updated_at
FROM exchange_rates e FULL OUTER JOIN l ON l.s = e.source_currency AND l.t = e.target_currency
