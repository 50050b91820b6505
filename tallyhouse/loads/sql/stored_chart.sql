SELECT * EXCLUDE (load_date, sound, outcome) FROM $screened_chart WHERE outcome = 'stored'
QUALIFY row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY load_date DESC) = 1
