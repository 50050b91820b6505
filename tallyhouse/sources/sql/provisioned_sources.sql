SELECT 'rd.rd_loan_holiday' AS table_name, count(*) AS row_count FROM rd_loan_holiday
UNION ALL SELECT 'rd.rd_account', count(*) FROM rd_account
UNION ALL SELECT 'rd.rd_account_balance', count(*) FROM rd_account_balance
UNION ALL SELECT 'dm.dm_client', count(*) FROM dm_client
