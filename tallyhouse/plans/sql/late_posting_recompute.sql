-- The old state is the same statement, run where the raw postings lack the late ones.
WITH early_postings AS (FROM ft_posting_f WHERE load_date <= DATE '2018-02-01'),
old_state AS (WITH ft_posting_f AS (FROM early_postings) FROM $(balance_active_accounts))
SELECT oper_date, account_rk, o.balance_out AS old_balance_out, n.balance_out AS new_balance_out,
    o.balance_out_rub AS old_balance_out_rub, n.balance_out_rub AS new_balance_out_rub
FROM old_state o JOIN $balance_active_accounts n USING (oper_date, account_rk)
WHERE o.balance_out <> n.balance_out OR o.balance_out_rub <> n.balance_out_rub
