SELECT * EXCLUDE (load_date, outcome) FROM $screened_balances WHERE outcome = 'stored'
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY load_date DESC) = 1
