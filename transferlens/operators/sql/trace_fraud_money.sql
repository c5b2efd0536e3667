WITH RECURSIVE owners AS (
    SELECT lower(trim(regexp_replace(full_name, '\s+', ' ', 'g'))) AS nname, min(id) AS owner_id
    FROM users GROUP BY 1 HAVING count(*) = 1
), moves AS (
    SELECT t.id, t.sender_id, o.owner_id AS paid, t.created_at,
           t.id IN (SELECT txn_id FROM analysis_log WHERE is_fraud) AS fraud
    FROM transfers t
    LEFT JOIN recipients r ON r.id = t.recipient_id
    LEFT JOIN owners o ON o.nname = lower(trim(regexp_replace(r.name, '\s+', ' ', 'g')))
    WHERE t.status IN ('FUNDED', 'PROCESSING', 'COMPLETED')
), traced AS (
    SELECT id, sender_id, paid, created_at, 0 AS hops FROM moves WHERE fraud
    UNION
    SELECT m.id, m.sender_id, m.paid, m.created_at, p.hops + 1
    FROM traced p JOIN moves m ON m.sender_id = p.paid AND p.sender_id <> m.sender_id AND p.created_at < m.created_at
    WHERE NOT m.fraud
)
SELECT id AS txn_id, sender_id, paid AS paid_user_id, min(hops) AS hops FROM traced GROUP BY ALL
