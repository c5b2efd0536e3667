-- Signups: malformed addresses rejected, then addresses already used or taken by an earlier signup.
WITH s AS (SELECT DISTINCT ON (command_id) * FROM account_commands WHERE command = 'SIGNUP'),
v AS (SELECT s.*, coalesce(regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), false) AS ok FROM s),
f AS (SELECT email, arg_min(command_id, ("at", seq, command_id)) AS first_id FROM v WHERE ok GROUP BY email)
SELECT v.command_id, v.email,
  CASE WHEN NOT v.ok THEN 'INVALID_EMAIL'
       WHEN v.email IN (SELECT email FROM users) OR f.first_id <> v.command_id THEN 'EMAIL_TAKEN' END AS error,
  CASE WHEN v.ok AND v.email NOT IN (SELECT email FROM users) AND f.first_id = v.command_id THEN 'user' END AS role,
  CASE WHEN v.ok AND v.email NOT IN (SELECT email FROM users) AND f.first_id = v.command_id THEN 'PENDING_SUBMISSION' END AS kyc_status,
  CASE WHEN v.ok AND v.email NOT IN (SELECT email FROM users) AND f.first_id = v.command_id THEN 0.0 END AS wallet_balance,
  CASE WHEN v.ok AND v.email NOT IN (SELECT email FROM users) AND f.first_id = v.command_id THEN 'ACTIVE' END AS wallet_frozen
FROM v LEFT JOIN f ON f.email = v.email
