SELECT data_actual_date, account_rk, account_number,
    account_number::DECIMAL(21, 0) AS account_numeric
FROM $stored_accounts
