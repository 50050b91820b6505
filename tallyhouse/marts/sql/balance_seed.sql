SELECT b.on_date AS oper_date, b.account_rk, b.currency_rk,
    b.balance_out::DECIMAL(23, 2) AS balance_out,
    (b.balance_out::DECIMAL(23, 2) * coalesce(reduced_cource, 1)::DECIMAL(14, 8))::DECIMAL(28, 10)
        AS balance_out_rub
FROM $stored_balances b
LEFT JOIN $stored_rates r ON r.currency_rk = b.currency_rk
    AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
WHERE b.on_date = DATE '2017-12-31'
QUALIFY row_number() OVER (PARTITION BY b.account_rk ORDER BY r.data_actual_date DESC) = 1
