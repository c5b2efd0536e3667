-- Rate must be positive, then the fee fraction must lie in [0, 1].
SELECT update_id,
  CASE WHEN rate IS NULL OR (CAST(rate AS VARCHAR) LIKE '%nan') OR rate <= 0 THEN 'RATE_NOT_POSITIVE'
       WHEN fee_percentage IS NULL OR (CAST(fee_percentage AS VARCHAR) LIKE '%nan') OR fee_percentage < 0 OR fee_percentage > 1 THEN 'FEE_OUT_OF_RANGE'
  END AS error
FROM rate_updates
