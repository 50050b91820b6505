SELECT client_rk, effective_from_date, row_no FROM $dedupe_keep_first
