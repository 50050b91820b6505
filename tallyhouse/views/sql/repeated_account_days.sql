SELECT account_rk, effective_date, count(*) AS row_count
FROM rd_account_balance GROUP BY 1, 2 HAVING row_count > 1
