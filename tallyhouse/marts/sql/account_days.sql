-- The version of each account that applies on each day of January.
SELECT day, a.*, CASE WHEN char_type = 'А' THEN 1 ELSE -1 END AS sign
FROM $january JOIN $stored_accounts a ON day BETWEEN data_actual_date AND data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY day, account_rk ORDER BY data_actual_date DESC) = 1
