SELECT * FROM $stored_accounts
WHERE DATE '2018-01-09' BETWEEN data_actual_date AND data_actual_end_date
