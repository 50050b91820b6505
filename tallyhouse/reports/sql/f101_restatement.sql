-- The filed report is the same statement, run where the raw tables lack the later deliveries.
WITH early_postings AS (FROM ft_posting_f WHERE load_date <= DATE '2018-02-01'),
early_balances AS (FROM ft_balance_f WHERE load_date <= DATE '2018-02-01'),
early_accounts AS (FROM md_account_d WHERE load_date <= DATE '2018-02-01'),
early_rates AS (FROM md_exchange_rate_d WHERE load_date <= DATE '2018-02-01'),
early_chart AS (FROM md_ledger_account_s WHERE load_date <= DATE '2018-02-01'),
filed AS (
    WITH ft_posting_f AS (FROM early_postings), ft_balance_f AS (FROM early_balances),
        md_account_d AS (FROM early_accounts), md_exchange_rate_d AS (FROM early_rates),
        md_ledger_account_s AS (FROM early_chart)
    FROM $(f101_report)),
filed_figures AS (FROM filed UNPIVOT (value FOR measure_name IN (COLUMNS('^(balance|turn)_')))),
restated_figures AS (
    FROM $f101_report UNPIVOT (value FOR measure_name IN (COLUMNS('^(balance|turn)_'))))
SELECT ledger_account, characteristic, measure_name,
    coalesce(f.value, 0) AS filed_value, coalesce(r.value, 0) AS restated_value,
    (restated_value - filed_value)::DECIMAL(23, 0) AS difference
FROM filed_figures f
FULL JOIN restated_figures r USING (ledger_account, characteristic, measure_name)
WHERE difference <> 0
