-- Submissions with the state after each: the latest accepted submission so far.
WITH c AS (
  SELECT DISTINCT ON (command_id) command_id, user_id, document_type, document_number, "at", seq
  FROM account_commands WHERE command = 'KYC_SUBMIT'
), e AS (
  SELECT c.*, u.id IS NOT NULL AS known, u.kyc_status AS k0, u.kyc_document_type AS t0, u.kyc_document_number AS n0,
    CASE WHEN u.id IS NULL THEN 'USER_NOT_FOUND'
         WHEN c.document_number IS NULL OR length(c.document_number) < 4 THEN 'DOCUMENT_TOO_SHORT'
         WHEN u.kyc_status = 'APPROVED' THEN 'ALREADY_APPROVED'
         WHEN lower(c.document_type) IS NULL OR lower(c.document_type) NOT IN ('passport','national_id','drivers_license') THEN 'BAD_DOCUMENT_TYPE'
    END AS error
  FROM c LEFT JOIN users u ON u.id = c.user_id
), s AS (
  SELECT e.*, (SELECT a FROM (
      SELECT struct_pack(t := lower(p.document_type), n := p.document_number) AS a, p."at", p.seq, p.command_id FROM e p
      WHERE p.error IS NULL AND p.user_id = e.user_id
        AND (p."at" < e."at" OR (p."at" = e."at" AND (p.seq < e.seq OR (p.seq = e.seq AND p.command_id <= e.command_id))))
      ORDER BY p."at" DESC, p.seq DESC, p.command_id DESC LIMIT 1)) AS last
  FROM e
)
SELECT command_id, user_id, error,
  CASE WHEN last IS NOT NULL THEN 'PENDING_APPROVAL' WHEN known THEN k0 END AS kyc_status,
  CASE WHEN last IS NOT NULL THEN last.t WHEN known THEN t0 END AS kyc_document_type,
  CASE WHEN last IS NOT NULL THEN last.n WHEN known THEN n0 END AS kyc_document_number
FROM s
