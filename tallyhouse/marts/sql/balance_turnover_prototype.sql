SELECT * FROM $accounts_with_currency_names LEFT JOIN rd_account_balance USING (account_rk)
