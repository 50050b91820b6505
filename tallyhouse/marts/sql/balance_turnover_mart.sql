SELECT today.* REPLACE (
    CASE WHEN today.account_in_sum IS NOT NULL
         THEN coalesce(eve.account_out_sum, today.account_in_sum) END AS account_in_sum)
FROM $balance_turnover_prototype today
LEFT JOIN rd_account_balance eve
    ON eve.account_rk = today.account_rk AND eve.effective_date = today.effective_date - 1
