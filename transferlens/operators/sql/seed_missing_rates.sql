-- Default rates inserted only for absent pairs.
WITH d(source_currency, target_currency, rate, fee_percentage) AS (
  VALUES ('USD','EUR',0.92,0.01), ('USD','KES',131.50,0.015), ('USD','INR',83.40,0.012),
         ('USD','PHP',56.80,0.013), ('USD','GBP',0.79,0.009), ('USD','MXN',18.25,0.014)
)
SELECT source_currency, target_currency, rate, fee_percentage FROM exchange_rates
UNION ALL
SELECT d.source_currency, d.target_currency, d.rate::DOUBLE, d.fee_percentage::DOUBLE FROM d
WHERE NOT EXISTS (SELECT 1 FROM exchange_rates e WHERE e.source_currency = d.source_currency AND e.target_currency = d.target_currency)
