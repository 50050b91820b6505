SELECT t.oper_date, t.account_rk, debet_amount,
    (debet_amount * coalesce(reduced_cource, 1)::DECIMAL(14, 8))::DECIMAL(28, 10)
        AS reduced_cource_debet,
    credit_amount,
    (credit_amount * coalesce(reduced_cource, 1)::DECIMAL(14, 8))::DECIMAL(28, 10)
        AS reduced_cource_credit
FROM $daily_totals t
LEFT JOIN $stored_accounts a ON a.account_rk = t.account_rk
LEFT JOIN $stored_rates r ON r.currency_rk = a.currency_rk
    AND t.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
WHERE t.oper_date IN (FROM $january)
