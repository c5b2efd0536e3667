-- Last accepted currency change per user; balances unchanged.
WITH c AS (SELECT DISTINCT ON (command_id) * FROM account_commands WHERE command = 'SET_CURRENCY'),
ok AS (
  SELECT user_id, upper(value) AS v, row_number() OVER (PARTITION BY user_id ORDER BY "at" DESC, seq DESC, command_id DESC) AS rn
  FROM c WHERE user_id IN (SELECT id FROM users) AND upper(value) IN ('USD','EUR','GBP','KES','INR','PHP','MXN')
)
SELECT u.id, coalesce(ok.v, u.base_currency) AS base_currency, u.wallet_balance
FROM users u LEFT JOIN ok ON ok.user_id = u.id AND ok.rn = 1
