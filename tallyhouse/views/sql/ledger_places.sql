SELECT data_actual_date, account_rk, account_number[1:3]::INTEGER AS ledger1_account,
    account_number[1:5]::INTEGER AS ledger_account
FROM $stored_accounts
