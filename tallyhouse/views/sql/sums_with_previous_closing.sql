SELECT *, (SELECT account_out_sum FROM $known_closings eve
           WHERE eve.account_rk = b.account_rk AND eve.effective_date = b.effective_date - 1)
    AS previous_out_sum
FROM rd_account_balance b
