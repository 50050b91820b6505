SELECT data_actual_date, account_rk, ledger_account, balance_out, start_date, chapter
FROM $stored_balances JOIN $stored_accounts USING (account_rk)
JOIN $stored_chart ON ledger_account = account_number[1:5]::INTEGER
WHERE on_date = DATE '2017-12-31'
