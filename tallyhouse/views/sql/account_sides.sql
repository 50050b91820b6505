SELECT data_actual_date, account_rk, char_type,
    CASE unicode(char_type) WHEN 1040 THEN 'active' WHEN 1055 THEN 'passive' ELSE 'mistyped' END
        AS side,
    if(side = 'active', 1, -1) AS debit_sign
FROM $stored_accounts
