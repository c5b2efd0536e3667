-- Users with an accepted reset lose their documents and return to PENDING_SUBMISSION.
WITH r AS (SELECT DISTINCT user_id FROM account_commands WHERE command = 'KYC_RESET' AND user_id IS NOT NULL)
SELECT u.id,
  CASE WHEN r.user_id IS NOT NULL THEN 'PENDING_SUBMISSION' ELSE u.kyc_status END AS kyc_status,
  CASE WHEN r.user_id IS NOT NULL THEN NULL ELSE u.kyc_document_type END AS kyc_document_type,
  CASE WHEN r.user_id IS NOT NULL THEN NULL ELSE u.kyc_document_number END AS kyc_document_number,
  u.wallet_frozen
FROM users u LEFT JOIN r ON r.user_id = u.id
