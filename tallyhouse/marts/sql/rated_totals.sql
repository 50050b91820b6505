-- The daily totals with the account version and the rate version that apply.
WITH described AS (
    SELECT t.*, a.account_number, a.currency_rk, a.currency_code
    FROM $daily_totals t
    LEFT JOIN $stored_accounts a ON a.account_rk = t.account_rk
        AND t.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    QUALIFY row_number()
        OVER (PARTITION BY t.oper_date, t.account_rk ORDER BY a.data_actual_date DESC) = 1)
SELECT d.*, r.data_actual_date AS rate_start, r.reduced_cource,
    coalesce(r.reduced_cource, 1)::DECIMAL(14, 8) AS rate
FROM described d
LEFT JOIN $stored_rates r ON r.currency_rk = d.currency_rk
    AND d.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
QUALIFY row_number()
    OVER (PARTITION BY d.oper_date, d.account_rk ORDER BY r.data_actual_date DESC) = 1
