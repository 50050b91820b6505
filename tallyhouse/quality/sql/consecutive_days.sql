-- Every pair of an account's rows that lie one day apart.
SELECT today.account_rk, today.effective_date, today.account_in_sum,
    eve.account_out_sum AS previous_out_sum,
    CASE WHEN today.account_in_sum IS NOT NULL
         THEN coalesce(eve.account_out_sum, today.account_in_sum) END AS corrected
FROM rd_account_balance today
JOIN rd_account_balance eve
    ON eve.account_rk = today.account_rk AND eve.effective_date = today.effective_date - 1
