SELECT * EXCLUDE (next_out_sum) FROM $closings_with_neighbours WHERE previous_out_sum IS NOT NULL
