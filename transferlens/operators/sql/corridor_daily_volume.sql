SELECT CAST(created_at AS DATE) AS day, source_currency, target_currency, status, count(*) AS n_transfers,
  sum(CAST(round(source_amount * 100) AS BIGINT)) AS source_cents, sum(CAST(round(fee * 100) AS BIGINT)) AS fee_cents,
  sum(CAST(round(target_amount * 100) AS BIGINT)) AS target_cents
FROM transfers GROUP BY ALL
