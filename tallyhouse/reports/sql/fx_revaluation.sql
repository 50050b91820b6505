WITH rated AS (
    SELECT b.account_rk, b.currency_rk, b.balance_out, b.balance_out_rub AS booked_rub,
        coalesce(r.reduced_cource, 1)::DECIMAL(14, 8) AS reduced_cource
    FROM $balance_active_accounts b
    JOIN $account_days a ON a.account_rk = b.account_rk AND a.day = b.oper_date
    LEFT JOIN $stored_rates r ON r.currency_rk = b.currency_rk
        AND b.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE b.oper_date = DATE '2018-01-31' AND a.currency_code NOT IN ('810', '643')
    QUALIFY row_number() OVER (PARTITION BY b.account_rk ORDER BY r.data_actual_date DESC) = 1)
SELECT *, (balance_out * reduced_cource)::DECIMAL(28, 10) AS revalued_rub,
    (revalued_rub - booked_rub)::DECIMAL(28, 10) AS difference_rub
FROM rated
