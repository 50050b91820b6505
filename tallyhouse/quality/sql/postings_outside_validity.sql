SELECT oper_date, account_rk,
    CASE WHEN bool_and(oper_date < data_actual_date) THEN 'before_opening'
         WHEN bool_and(oper_date > data_actual_end_date) THEN 'after_closing'
         ELSE 'in_gap' END AS timing,
    debet_amount, credit_amount
FROM $turnover_period JOIN $stored_accounts USING (account_rk)
GROUP BY oper_date, account_rk, debet_amount, credit_amount
HAVING NOT bool_or(oper_date BETWEEN data_actual_date AND data_actual_end_date)
