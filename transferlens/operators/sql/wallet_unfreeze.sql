-- Sequential unfreeze fold per user.
WITH RECURSIVE c AS (
  SELECT DISTINCT ON (command_id) command_id, user_id, "at", seq FROM account_commands WHERE command = 'WALLET_UNFREEZE'
), o AS (
  SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY "at", seq, command_id) AS k,
         u.id IS NOT NULL AS known, u.wallet_frozen AS w0, u.kyc_status AS k0
  FROM c LEFT JOIN users u ON u.id = c.user_id
), walk AS (
  SELECT user_id, k, command_id, known,
         CASE WHEN NOT known THEN 'USER_NOT_FOUND' WHEN w0 IS DISTINCT FROM 'FROZEN' THEN 'NOT_FROZEN' END AS error,
         CASE WHEN NOT known THEN NULL WHEN w0 = 'FROZEN' THEN 'ACTIVE' ELSE w0 END AS wallet_frozen,
         CASE WHEN NOT known THEN NULL WHEN w0 = 'FROZEN' AND k0 = 'FROZEN' THEN 'PENDING_SUBMISSION' ELSE k0 END AS kyc_status
  FROM o WHERE k = 1
  UNION ALL
  SELECT o.user_id, o.k, o.command_id, o.known,
         CASE WHEN NOT o.known THEN 'USER_NOT_FOUND' WHEN w.wallet_frozen IS DISTINCT FROM 'FROZEN' THEN 'NOT_FROZEN' END,
         CASE WHEN NOT o.known THEN NULL WHEN w.wallet_frozen = 'FROZEN' THEN 'ACTIVE' ELSE w.wallet_frozen END,
         CASE WHEN NOT o.known THEN NULL WHEN w.wallet_frozen = 'FROZEN' AND w.kyc_status = 'FROZEN' THEN 'PENDING_SUBMISSION' ELSE w.kyc_status END
  FROM walk w JOIN o ON o.user_id IS NOT DISTINCT FROM w.user_id AND o.k = w.k + 1
)
SELECT command_id, user_id, error, wallet_frozen, kyc_status FROM walk
