SELECT * EXCLUDE (load_date, sound, outcome) FROM $screened_accounts WHERE outcome = 'stored'
QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY load_date DESC) = 1
