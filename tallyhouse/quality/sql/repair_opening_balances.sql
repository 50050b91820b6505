SELECT b.account_rk, b.effective_date,
    if(b.account_in_sum IS NULL, NULL, coalesce(eve.account_out_sum, b.account_in_sum))
        AS account_in_sum,
    b.account_out_sum, (b.account_in_sum <> eve.account_out_sum) IS TRUE AS repaired
FROM rd_account_balance b
LEFT JOIN $known_closings eve
    ON eve.account_rk = b.account_rk AND eve.effective_date = b.effective_date - 1
