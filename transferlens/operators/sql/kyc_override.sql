-- Last accepted override per user in ("at", seq) order.
WITH c AS (SELECT DISTINCT ON (command_id) * FROM account_commands WHERE command = 'KYC_SET_STATUS'),
ok AS (
  SELECT user_id, upper(value) AS v, row_number() OVER (PARTITION BY user_id ORDER BY "at" DESC, seq DESC, command_id DESC) AS rn
  FROM c WHERE user_id IN (SELECT id FROM users)
    AND upper(value) IN ('APPROVED','PENDING_SUBMISSION','PENDING_APPROVAL','REJECTED','FROZEN')
)
SELECT u.id, coalesce(ok.v, u.kyc_status) AS kyc_status FROM users u LEFT JOIN ok ON ok.user_id = u.id AND ok.rn = 1
