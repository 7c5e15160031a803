SELECT seq,
       CASE WHEN username IS NULL OR username = '' THEN 'missing_username'
            WHEN password IS NULL OR password = '' THEN 'missing_password'
            WHEN role IS NULL OR role NOT IN ('pharmacist', 'doctor', 'nurse', 'admin', 'user') THEN 'bad_role'
       END AS reason
FROM account_feed
