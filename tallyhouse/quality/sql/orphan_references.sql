WITH dangling(table_name, column_name, missing_rk) AS (
    SELECT 'ft_posting_f', 'debet_account_rk', debet_account_rk
    FROM ft_posting_f ANTI JOIN md_account_d ON account_rk = debet_account_rk
    UNION ALL
    SELECT 'ft_posting_f', 'credit_account_rk', credit_account_rk
    FROM ft_posting_f ANTI JOIN md_account_d ON account_rk = credit_account_rk
    UNION ALL
    SELECT 'ft_balance_f', 'account_rk', account_rk
    FROM ft_balance_f ANTI JOIN md_account_d USING (account_rk)
    UNION ALL
    SELECT 'rd_deal_info', 'client_rk', client_rk
    FROM rd_deal_info ANTI JOIN dm_client USING (client_rk)
    UNION ALL
    SELECT 'rd_deal_info', 'product_rk', product_rk
    FROM rd_deal_info ANTI JOIN rd_product_info USING (product_rk)
    UNION ALL
    SELECT 'rd_loan_holiday', 'deal_rk', deal_rk
    FROM rd_loan_holiday ANTI JOIN rd_deal_info USING (deal_rk)
    UNION ALL
    SELECT 'rd_account_balance', 'account_rk', account_rk
    FROM rd_account_balance ANTI JOIN rd_account USING (account_rk))
SELECT *, count(*) AS row_count FROM dangling WHERE missing_rk IS NOT NULL GROUP BY ALL
