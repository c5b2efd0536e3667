-- Reprice from current currencies and rates; Python-style rounding via printf.
WITH p AS (
  SELECT t.id AS txn_id, t.source_amount, t.exchange_rate AS s_rate, t.fee AS s_fee, t.target_amount AS s_target,
         upper(coalesce(u.base_currency, 'USD')) AS source_currency, upper(r.currency) AS target_currency
  FROM transfers t LEFT JOIN users u ON u.id = t.sender_id LEFT JOIN recipients r ON r.id = t.recipient_id
), q AS (
  SELECT p.*,
         CASE WHEN p.source_currency = p.target_currency THEN 1.0 ELSE x.rate END AS rate,
         CASE WHEN p.source_currency = p.target_currency THEN 0.005 ELSE x.fee_percentage END AS feep
  FROM p LEFT JOIN exchange_rates x ON x.source_currency = p.source_currency AND x.target_currency = p.target_currency
)
SELECT txn_id, source_currency, target_currency, rate AS exchange_rate,
       printf('%.2f', source_amount * feep)::DOUBLE AS fee,
       printf('%.2f', source_amount * rate)::DOUBLE AS target_amount,
       printf('%.2f', source_amount + printf('%.2f', source_amount * feep)::DOUBLE)::DOUBLE AS total_cost,
       CASE WHEN rate IS NULL THEN NULL
            ELSE rate = s_rate AND printf('%.2f', source_amount * feep)::DOUBLE = s_fee
                 AND printf('%.2f', source_amount * rate)::DOUBLE = s_target END AS matches_stored
FROM q
