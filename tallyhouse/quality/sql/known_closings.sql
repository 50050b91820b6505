SELECT account_rk, effective_date, min(account_out_sum) AS account_out_sum
FROM rd_account_balance WHERE account_rk IS NOT NULL AND effective_date IS NOT NULL
GROUP BY account_rk, effective_date HAVING count(DISTINCT account_out_sum) = 1
