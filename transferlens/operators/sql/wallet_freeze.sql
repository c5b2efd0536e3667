-- Sequential freeze fold per user.
WITH RECURSIVE c AS (
  SELECT DISTINCT ON (command_id) command_id, user_id, reason, "at", seq FROM account_commands WHERE command = 'WALLET_FREEZE'
), o AS (
  SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY "at", seq, command_id) AS k,
         u.id IS NOT NULL AS known, coalesce(u.wallet_frozen, 'ACTIVE') AS w0, u.kyc_status AS k0
  FROM c LEFT JOIN users u ON u.id = c.user_id
), walk AS (
  SELECT user_id, k, command_id, reason, known,
         CASE WHEN NOT known THEN 'USER_NOT_FOUND' WHEN w0 = 'FROZEN' THEN 'ALREADY_FROZEN' END AS error,
         CASE WHEN known THEN 'FROZEN' END AS wallet_frozen,
         CASE WHEN NOT known THEN NULL WHEN w0 = 'FROZEN' THEN k0 ELSE 'FROZEN' END AS kyc_status
  FROM o WHERE k = 1
  UNION ALL
  SELECT o.user_id, o.k, o.command_id, o.reason, o.known,
         CASE WHEN NOT o.known THEN 'USER_NOT_FOUND' WHEN w.wallet_frozen = 'FROZEN' THEN 'ALREADY_FROZEN' END,
         CASE WHEN o.known THEN 'FROZEN' END,
         CASE WHEN NOT o.known THEN NULL WHEN w.wallet_frozen = 'FROZEN' THEN w.kyc_status ELSE 'FROZEN' END
  FROM walk w JOIN o ON o.user_id IS NOT DISTINCT FROM w.user_id AND o.k = w.k + 1
)
SELECT command_id, user_id, error, reason, wallet_frozen, kyc_status FROM walk
