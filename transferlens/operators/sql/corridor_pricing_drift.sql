-- Daily stored-corridor counts of transfers whose reprice at current rates differs from the stored figures.
WITH p AS (
  SELECT t.id, CAST(t.created_at AS DATE) AS day, t.source_currency AS ss, t.target_currency AS st, t.source_amount, t.fee AS s_fee,
         t.exchange_rate AS s_rate, t.target_amount AS s_target,
         upper(coalesce(u.base_currency, 'USD')) AS sc, upper(r.currency) AS tc
  FROM transfers t LEFT JOIN users u ON u.id = t.sender_id LEFT JOIN recipients r ON r.id = t.recipient_id
), q AS (
  SELECT p.*, CASE WHEN sc = tc THEN 1.0 ELSE x.rate END AS rate, CASE WHEN sc = tc THEN 0.005 ELSE x.fee_percentage END AS feep
  FROM p LEFT JOIN exchange_rates x ON x.source_currency = p.sc AND x.target_currency = p.tc
), m AS (
  SELECT *, printf('%.2f', source_amount * feep)::DOUBLE AS fee, printf('%.2f', source_amount * rate)::DOUBLE AS tgt FROM q
), k AS (
  SELECT *, CASE WHEN rate IS NULL THEN NULL ELSE rate = s_rate AND fee = s_fee AND tgt = s_target END AS ok FROM m
)
SELECT day, ss AS source_currency, st AS target_currency, count(*) AS n_transfers,
  count(*) FILTER (WHERE ok IS NULL) AS unpriced, count(*) FILTER (WHERE NOT ok) AS drifted,
  coalesce(sum(abs(CAST(round(fee * 100) AS BIGINT) - CAST(round(s_fee * 100) AS BIGINT))) FILTER (WHERE NOT ok), 0) AS fee_drift_cents
FROM k GROUP BY ALL
