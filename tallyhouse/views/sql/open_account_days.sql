SELECT account_rk, account_number, day FROM $account_days
