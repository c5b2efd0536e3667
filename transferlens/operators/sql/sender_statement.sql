SELECT t.id AS txn_id, t.sender_id, t.reference_number,
  CASE WHEN r.id IS NOT NULL AND r.sender_id = t.sender_id THEN r.name || ' (' || r.bank_name || ')'
       ELSE 'Recipient ID: ' || CAST(t.recipient_id AS VARCHAR) END AS label,
  t.source_amount, t.fee, t.source_amount + t.fee AS total_cost, t.target_amount, t.target_currency,
  t.status IN ('FAILED', 'SUSPICIOUS') AS is_risk
FROM transfers t LEFT JOIN recipients r ON r.id = t.recipient_id
