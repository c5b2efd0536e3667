SELECT t.id AS txn_id,
  CASE WHEN u.id IS NOT NULL THEN struct_pack(id := u.id, email := u.email, full_name := u.full_name, role := u.role, kyc_status := u.kyc_status,
    wallet_balance := u.wallet_balance, wallet_frozen := coalesce(u.wallet_frozen, 'ACTIVE'), base_currency := coalesce(u.base_currency, 'USD'),
    created_at := u.created_at) END AS sender,
  CASE WHEN r.id IS NOT NULL THEN struct_pack(id := r.id, sender_id := r.sender_id, name := r.name, bank_name := r.bank_name,
    account_number := r.account_number, country := r.country, currency := r.currency, created_at := r.created_at) END AS recipient
FROM transfers t LEFT JOIN users u ON u.id = t.sender_id LEFT JOIN recipients r ON r.id = t.recipient_id
