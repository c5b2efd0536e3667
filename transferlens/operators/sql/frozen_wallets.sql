-- Frozen users with the reason of their latest freeze command or automatic freeze (commands win ties).
WITH ev AS (
  SELECT DISTINCT ON (command_id) user_id, "at" AS t, 1 AS pri, command_id AS eid, reason FROM account_commands WHERE command = 'WALLET_FREEZE'
  UNION ALL
  SELECT sender_id, analyzed_at, 0, id,
    'Auto-frozen: ' || fraud_type || ' detected (score: ' || printf('%.1f', anomaly_score) || ')'
  FROM analysis_log WHERE NOT (CAST(anomaly_score AS VARCHAR) LIKE '%nan') AND anomaly_score >= 85
), last AS (SELECT user_id, arg_max(reason, (t, pri, eid)) AS reason, max(t) AS t FROM ev GROUP BY user_id)
SELECT u.id AS user_id, u.full_name, u.kyc_status, l.reason AS latest_reason, l.t AS latest_freeze_at
FROM users u LEFT JOIN last l ON l.user_id = u.id WHERE u.wallet_frozen = 'FROZEN'
