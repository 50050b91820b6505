WITH versions(table_name, entity_rk, starts, ends) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM $stored_accounts
    UNION ALL
    SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date
    FROM $stored_currencies
    UNION ALL
    SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date
    FROM $stored_rates),
usable AS (FROM versions WHERE starts <= ends),
compared AS (
    SELECT v.*, max(earlier.ends) AS covered_to
    FROM usable v JOIN usable earlier USING (table_name, entity_rk)
    WHERE earlier.starts < v.starts GROUP BY ALL)
SELECT table_name, entity_rk, starts AS data_actual_date,
    if(ends IS NULL, 'no_end', 'reversed') AS issue, NULL::INTEGER AS day_count
FROM versions WHERE ends IS NULL OR ends < starts
UNION ALL
SELECT table_name, entity_rk, starts, 'gap', (starts - covered_to - 1)::INTEGER
FROM compared WHERE starts > covered_to + 1
UNION ALL
SELECT table_name, entity_rk, starts, 'overlap', (least(ends, covered_to) - starts + 1)::INTEGER
FROM compared WHERE starts <= covered_to
