SELECT * FROM ft_posting_f WHERE debet_account_rk IS NOT NULL AND credit_account_rk IS NOT NULL
