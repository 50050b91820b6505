-- The accounts that Form 101 counts, with their four rouble measures.
WITH chosen AS (
    FROM $stored_accounts
    WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1),
moved AS (
    SELECT account_rk, sum(reduced_cource_debet) AS debits, sum(reduced_cource_credit) AS credits
    FROM $turnover_period GROUP BY account_rk)
SELECT a.account_rk, account_number[1:5] AS ledger_account, char_type AS characteristic,
    currency_code IN ('810', '643') AS in_roubles, t.account_rk IS NOT NULL AS has_turnover,
    coalesce(s.balance_out_rub, 0)::DECIMAL(28, 10) AS balance_in,
    coalesce(debits, 0)::DECIMAL(28, 10) AS turn_deb,
    coalesce(credits, 0)::DECIMAL(28, 10) AS turn_cre,
    coalesce(c.balance_out_rub, 0)::DECIMAL(28, 10) AS balance_out
FROM chosen a
LEFT JOIN $balance_seed s ON s.account_rk = a.account_rk
LEFT JOIN moved t ON t.account_rk = a.account_rk
LEFT JOIN $balance_active_accounts c
    ON c.account_rk = a.account_rk AND c.oper_date = DATE '2018-01-31'
