SELECT row_number() OVER (ORDER BY id) AS rank, id, email, role, kyc_status FROM users
