SELECT today.*, eve.account_out_sum AS previous_out_sum, morrow.account_out_sum AS next_out_sum
FROM $known_closings today
LEFT JOIN $known_closings eve
    ON eve.account_rk = today.account_rk AND eve.effective_date = today.effective_date - 1
LEFT JOIN $known_closings morrow
    ON morrow.account_rk = today.account_rk AND morrow.effective_date = today.effective_date + 1
