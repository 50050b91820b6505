SELECT a.account_rk, account_number, currency_code,
    (SELECT min(v.data_actual_date) FROM $stored_accounts v WHERE v.account_rk = a.account_rk)
        AS first_valid_date,
    balance_out
FROM $account_days a
LEFT JOIN $stored_balances b ON b.account_rk = a.account_rk AND on_date = DATE '2017-12-31'
WHERE day = DATE '2018-01-31' AND a.account_rk NOT IN (
    SELECT account_rk FROM $daily_totals WHERE oper_date IN (FROM $january))
