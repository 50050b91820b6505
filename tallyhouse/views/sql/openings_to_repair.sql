SELECT * EXCLUDE (previous_out_sum) FROM $sums_with_previous_closing
WHERE account_in_sum <> previous_out_sum
