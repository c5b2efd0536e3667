SELECT id, email, full_name, kyc_document_type, kyc_document_number FROM users WHERE kyc_status = 'PENDING_APPROVAL'
