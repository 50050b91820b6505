-- Each day is computed from the day before.
WITH RECURSIVE signs AS (
    SELECT account_rk, CASE WHEN min(char_type) = 'А' THEN 1 ELSE -1 END AS sign
    FROM $stored_accounts GROUP BY account_rk HAVING count(*) = 1),
days AS (
    FROM $balance_seed
    UNION ALL
    SELECT d.oper_date + 1, d.account_rk, d.currency_rk,
        coalesce(d.balance_out, 0)
            + sign * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)),
        coalesce(d.balance_out_rub, 0)
            + sign * (coalesce(reduced_cource_debet, 0) - coalesce(reduced_cource_credit, 0))
    FROM days d
    JOIN signs s ON s.account_rk = d.account_rk
    LEFT JOIN $turnover_period t ON t.account_rk = d.account_rk AND t.oper_date = d.oper_date + 1
    WHERE d.oper_date < DATE '2018-01-31')
SELECT * FROM days WHERE oper_date IN (FROM $january)
