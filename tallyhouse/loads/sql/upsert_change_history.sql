WITH applied AS (SELECT DISTINCT * FROM $screened_balances WHERE outcome = 'stored')
SELECT load_date, on_date, account_rk,
    CASE WHEN row_number() OVER w = 1 THEN 'insert' ELSE 'update' END AS change_type,
    lag(currency_rk) OVER w AS old_currency_rk, lag(balance_out) OVER w AS old_balance_out,
    currency_rk AS new_currency_rk, balance_out AS new_balance_out
FROM applied
WINDOW w AS (PARTITION BY on_date, account_rk ORDER BY load_date)
QUALIFY change_type = 'insert' OR old_currency_rk IS DISTINCT FROM new_currency_rk
    OR old_balance_out IS DISTINCT FROM new_balance_out
