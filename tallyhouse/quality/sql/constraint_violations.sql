WITH limits(place, width) AS (VALUES
    ('md_account_d.account_number', 20), ('md_account_d.char_type', 1),
    ('md_account_d.currency_code', 3), ('md_currency_d.currency_code', 25),
    ('md_currency_d.code_iso_char', 3), ('md_exchange_rate_d.code_iso_num', 3),
    ('md_ledger_account_s.chapter', 1), ('md_ledger_account_s.chapter_name', 16),
    ('md_ledger_account_s.section_name', 22), ('md_ledger_account_s.subsection_name', 21),
    ('md_ledger_account_s.ledger1_account_name', 47),
    ('md_ledger_account_s.ledger_account_name', 153), ('md_ledger_account_s.characteristic', 1)),
cells AS (
    SELECT *, table_name || '.' || column_name AS place,
        CASE WHEN regexp_full_match(value, '\d\d\.\d\d\.\d{4}') AND value NOT LIKE '%0000'
             THEN try_strptime(value, '%d.%m.%Y')::DATE END AS day_first,
        CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value NOT LIKE '0000%'
             THEN try_strptime(value, '%Y-%m-%d')::DATE END AS iso
    FROM $delivered_values),
keys(table_name, load_date, entity, day) AS (
    SELECT 'ft_balance_f', load_date, account_rk, on_date FROM ft_balance_f
    UNION ALL SELECT 'md_account_d', load_date, account_rk, data_actual_date FROM md_account_d
    UNION ALL SELECT 'md_currency_d', load_date, currency_rk, data_actual_date FROM md_currency_d
    UNION ALL
    SELECT 'md_exchange_rate_d', load_date, currency_rk, data_actual_date FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s', load_date, ledger_account, start_date FROM md_ledger_account_s),
broken AS (
    SELECT table_name, column_name, 'not_null' AS rule_name FROM cells
    WHERE value IS NULL AND (table_name = 'md_account_d' OR place IN (
        'ft_posting_f.oper_date', 'ft_posting_f.credit_account_rk', 'ft_posting_f.debet_account_rk',
        'ft_balance_f.on_date', 'ft_balance_f.account_rk',
        'md_currency_d.currency_rk', 'md_currency_d.data_actual_date',
        'md_exchange_rate_d.currency_rk', 'md_exchange_rate_d.data_actual_date',
        'md_ledger_account_s.ledger_account', 'md_ledger_account_s.start_date'))
    UNION ALL
    SELECT table_name, column_name, 'date' FROM cells
    WHERE column_name LIKE '%date' AND value IS NOT NULL
        AND if(table_name LIKE 'ft%', day_first, iso) IS NULL
    UNION ALL
    SELECT table_name, column_name, 'length' FROM cells JOIN limits USING (place)
    WHERE length(value) > width
    UNION ALL
    SELECT table_name, '*', 'key' FROM keys WHERE entity IS NOT NULL AND day <> ''
    QUALIFY count(*) OVER (PARTITION BY table_name, load_date, entity, day) > 1)
SELECT *, count(*) AS violations FROM broken GROUP BY ALL
