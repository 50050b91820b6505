SELECT account_rk, account_number, char_type, a.currency_rk,
    account_number[1:3]::INTEGER AS ledger1_account, account_number[1:5]::INTEGER AS ledger_account,
    account_number::DECIMAL(21, 0) AS account_numeric, chapter, ledger_account_name, code_iso_char,
    coalesce(r.reduced_cource, 1)::DECIMAL(14, 8) AS reduced_cource
FROM $account_days a
LEFT JOIN $stored_chart l ON l.ledger_account = account_number[1:5]::INTEGER
    AND day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
LEFT JOIN $stored_currencies c ON c.currency_rk = a.currency_rk
    AND day BETWEEN c.data_actual_date AND c.data_actual_end_date
LEFT JOIN $stored_rates r ON r.currency_rk = a.currency_rk
    AND day BETWEEN r.data_actual_date AND r.data_actual_end_date
WHERE day = DATE '2018-01-09'
QUALIFY row_number() OVER (
    PARTITION BY account_rk
    ORDER BY start_date DESC, c.data_actual_date DESC, r.data_actual_date DESC) = 1
