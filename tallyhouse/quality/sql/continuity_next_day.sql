SELECT account_rk, effective_date - 1 AS effective_date, previous_out_sum AS account_out_sum,
    account_in_sum AS future_account_in_sum, corrected AS correct_in_sum_future
FROM $consecutive_days
