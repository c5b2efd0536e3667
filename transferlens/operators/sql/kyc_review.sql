-- Sequential review fold per user, written as a recursive walk over each user's commands.
WITH RECURSIVE c AS (
  SELECT DISTINCT ON (command_id) command_id, user_id, command, "at", seq FROM account_commands
  WHERE command IN ('KYC_APPROVE', 'KYC_REJECT')
), o AS (
  SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY "at", seq, command_id) AS k, u.kyc_status AS stored, u.id IS NOT NULL AS known
  FROM c LEFT JOIN users u ON u.id = c.user_id
), walk AS (
  SELECT o.user_id, o.k, o.command_id, o.known,
         CASE WHEN NOT o.known THEN 'USER_NOT_FOUND' WHEN o.stored IS DISTINCT FROM 'PENDING_APPROVAL' THEN 'NOT_PENDING_APPROVAL' END AS error,
         CASE WHEN NOT o.known THEN NULL WHEN o.stored = 'PENDING_APPROVAL'
              THEN (CASE WHEN o.command = 'KYC_APPROVE' THEN 'APPROVED' ELSE 'REJECTED' END) ELSE o.stored END AS kyc_status
  FROM o WHERE o.k = 1
  UNION ALL
  SELECT o.user_id, o.k, o.command_id, o.known,
         CASE WHEN NOT o.known THEN 'USER_NOT_FOUND' WHEN w.kyc_status IS DISTINCT FROM 'PENDING_APPROVAL' THEN 'NOT_PENDING_APPROVAL' END,
         CASE WHEN NOT o.known THEN NULL WHEN w.kyc_status = 'PENDING_APPROVAL'
              THEN (CASE WHEN o.command = 'KYC_APPROVE' THEN 'APPROVED' ELSE 'REJECTED' END) ELSE w.kyc_status END
  FROM walk w JOIN o ON o.user_id IS NOT DISTINCT FROM w.user_id AND o.k = w.k + 1
)
SELECT command_id, user_id, error, kyc_status FROM walk
