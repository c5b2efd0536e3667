SELECT id, email, full_name, role, kyc_status, kyc_document_type, kyc_document_number, wallet_balance,
       coalesce(wallet_frozen, 'ACTIVE') AS wallet_frozen, coalesce(base_currency, 'USD') AS base_currency, created_at
FROM users
