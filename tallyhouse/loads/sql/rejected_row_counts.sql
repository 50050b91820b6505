WITH outcomes(table_name, load_date, outcome) AS (
    SELECT 'ft_posting_f', load_date, outcome FROM $screened_postings
    UNION ALL SELECT 'ft_balance_f', load_date, outcome FROM $screened_balances
    UNION ALL SELECT 'md_account_d', load_date, outcome FROM $screened_accounts
    UNION ALL SELECT 'md_currency_d', load_date, outcome FROM $screened_currencies
    UNION ALL SELECT 'md_exchange_rate_d', load_date, outcome FROM $screened_rates
    UNION ALL SELECT 'md_ledger_account_s', load_date, outcome FROM $screened_chart)
SELECT table_name, load_date, count(*) AS row_count
FROM outcomes WHERE outcome = 'rejected' GROUP BY 1, 2
