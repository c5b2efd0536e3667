-- Validation and pricing of single requests (new ids and references are open and not compared).
SELECT q.request_id,
  CASE
    WHEN q.source_amount IS NULL OR CAST(q.source_amount AS VARCHAR) LIKE '%nan' OR q.source_amount <= 0 THEN 'AMOUNT_NOT_POSITIVE'
    WHEN u.id IS NULL OR u.kyc_status IS DISTINCT FROM 'APPROVED' THEN 'KYC_NOT_APPROVED'
    WHEN r.id IS NULL OR r.sender_id <> q.sender_id THEN 'RECIPIENT_NOT_FOUND'
    WHEN upper(coalesce(u.base_currency, 'USD')) <> upper(r.currency) AND x.id IS NULL THEN 'PAIR_NOT_SUPPORTED'
  END AS error,
  q.sender_id, q.recipient_id, upper(coalesce(u.base_currency, 'USD')) AS source_currency, upper(r.currency) AS target_currency,
  q.source_amount
FROM transfer_requests q
LEFT JOIN users u ON u.id = q.sender_id
LEFT JOIN recipients r ON r.id = q.recipient_id
LEFT JOIN exchange_rates x ON x.source_currency = upper(coalesce(u.base_currency, 'USD')) AND x.target_currency = upper(r.currency)
