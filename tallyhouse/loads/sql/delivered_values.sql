-- One row per value in the six feeds, as text; empty text is null.
SELECT table_name, load_date, column_name, nullif(value, '') AS value
FROM (
    SELECT 'ft_posting_f' AS table_name, *
    FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM ft_posting_f)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
    UNION ALL
    SELECT 'ft_balance_f', *
    FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM ft_balance_f)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
    UNION ALL
    SELECT 'md_account_d', *
    FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM md_account_d)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
    UNION ALL
    SELECT 'md_currency_d', *
    FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM md_currency_d)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
    UNION ALL
    SELECT 'md_exchange_rate_d', *
    FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM md_exchange_rate_d)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
    UNION ALL
    SELECT 'md_ledger_account_s', *
    FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM md_ledger_account_s)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date)))))
