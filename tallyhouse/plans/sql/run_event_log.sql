SELECT 'log_dm_account_turnover_f ' || day AS event_name,
    if(day = DATE '2018-01-09', 2, 1)::BIGINT AS entries, count(oper_date) AS rows_written
FROM $january LEFT JOIN $turnover_period ON oper_date = day GROUP BY day
UNION ALL
SELECT 'log_dm_account_balance_f ' || day, 1, count(oper_date)
FROM $january LEFT JOIN $balance_active_accounts ON oper_date = day GROUP BY day
UNION ALL
SELECT unnest(['fill_f101_round_f 2018-02-01', 'extract_dm.dm_f101_round_f']), 1, count(*)
FROM $f101_report
