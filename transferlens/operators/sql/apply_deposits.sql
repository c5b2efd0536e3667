-- Stored balance plus accepted deposits summed in cents.
WITH d AS (SELECT DISTINCT ON (command_id) * FROM account_commands WHERE command = 'DEPOSIT'),
ok AS (
  SELECT d.user_id, count(*) AS n, sum(CAST(round(d.amount * 100) AS BIGINT)) AS c
  FROM d JOIN users u ON u.id = d.user_id
  WHERE d.amount IS NOT NULL AND NOT (CAST(d.amount AS VARCHAR) LIKE '%nan') AND d.amount > 0
  GROUP BY d.user_id
)
SELECT u.id, coalesce(ok.n, 0) AS deposits,
       CASE WHEN ok.c IS NULL THEN u.wallet_balance ELSE u.wallet_balance + ok.c / 100.0 END AS wallet_balance
FROM users u LEFT JOIN ok ON ok.user_id = u.id
