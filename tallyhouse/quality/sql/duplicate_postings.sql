SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
    count(*) AS copy_count, min(load_date) AS first_load_date, max(load_date) AS last_load_date,
    (sum(debet_amount) - debet_amount)::DECIMAL(23, 2) AS excess_debet_amount
FROM $screened_postings WHERE outcome = 'stored'
GROUP BY 1, 2, 3, 4, 5 HAVING copy_count > 1
