-- Hours are counted between consecutive starts and ends of freezes.
WITH unfreezes AS (
    SELECT DISTINCT user_id, "at" FROM account_commands WHERE command = 'WALLET_UNFREEZE'
), freezes AS (
    SELECT l.id, l.sender_id AS user_id, l.analyzed_at AS a, l.analyzed_at + INTERVAL 72 HOURS AS e,
           (SELECT min(u.at) FROM unfreezes u WHERE u.user_id = l.sender_id AND u.at >= l.analyzed_at
                                               AND u.at < l.analyzed_at + INTERVAL 72 HOURS) AS u
    FROM analysis_log l WHERE l.anomaly_score >= 85 AND l.anomaly_score::VARCHAR <> 'nan'
), edges AS (
    SELECT user_id, a AS t FROM freezes UNION SELECT user_id, coalesce(u, e) FROM freezes
), steps AS (
    SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS nxt FROM edges
), hours AS (
    SELECT user_id, sum(epoch_us(nxt) - epoch_us(t)) / 3.6e9 AS h FROM steps s
    WHERE EXISTS (SELECT 1 FROM freezes f WHERE f.user_id = s.user_id AND f.a <= s.t AND s.t < coalesce(f.u, f.e))
    GROUP BY user_id
), sent AS (
    SELECT sender_id AS user_id, count(*) AS n FROM transfers t
    WHERE EXISTS (SELECT 1 FROM freezes f WHERE f.user_id = t.sender_id AND f.a <= t.created_at AND t.created_at < coalesce(f.u, f.e))
    GROUP BY 1
), checks AS (
    SELECT sender_id AS user_id, analyzed_at AS q FROM analysis_log WHERE anomaly_score >= 85 AND anomaly_score::VARCHAR <> 'nan'
    UNION ALL
    SELECT user_id, "at" FROM (SELECT DISTINCT command_id, user_id, "at" FROM account_commands WHERE command = 'KYC_RESET')
), open_checks AS (
    SELECT user_id, count(*) AS n FROM checks c
    WHERE NOT EXISTS (SELECT 1 FROM account_commands s WHERE s.command = 'KYC_SUBMIT' AND s.user_id = c.user_id
                                                         AND s.at > c.q AND s.at <= TIMESTAMP '2025-03-30 12:00:00')
    GROUP BY user_id
)
SELECT f.user_id, any_value(p.full_name) AS full_name,
       (SELECT count(*) FROM analysis_log l WHERE l.sender_id = f.user_id) AS actions, count(*) AS freezes,
       coalesce(any_value(h.h), 0) AS frozen_hours, coalesce(any_value(s.n), 0) AS sent_while_frozen,
       arg_max(CASE WHEN f.u IS NOT NULL THEN 'REVERSED' WHEN f.e <= TIMESTAMP '2025-03-30 12:00:00' THEN 'EXPIRED' ELSE 'ACTIVE' END,
               (f.a, f.id)) AS last_freeze_status,
       coalesce(any_value(o.n), 0) AS open_reverifications
FROM freezes f
LEFT JOIN users p ON p.id = f.user_id
LEFT JOIN hours h ON h.user_id = f.user_id
LEFT JOIN sent s ON s.user_id = f.user_id
LEFT JOIN open_checks o ON o.user_id = f.user_id
GROUP BY f.user_id
