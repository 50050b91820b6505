SELECT account_rk, effective_date, account_in_sum, previous_out_sum AS previos_account_out_sum,
    corrected AS correct_in_sum_today
FROM $consecutive_days
