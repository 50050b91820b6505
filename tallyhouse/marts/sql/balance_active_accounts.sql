-- Each unbroken run of valid days starts from the opening row or from zero, and goes day by day.
WITH RECURSIVE days AS (
    SELECT a.day - 1 AS oper_date, a.account_rk, a.currency_rk,
        coalesce(s.balance_out, 0)::DECIMAL(23, 2) AS balance_out,
        coalesce(s.balance_out_rub, 0)::DECIMAL(28, 10) AS balance_out_rub, false AS shown
    FROM $account_days a
    LEFT JOIN $balance_seed s ON s.account_rk = a.account_rk AND s.oper_date = a.day - 1
    ANTI JOIN $account_days eve ON eve.account_rk = a.account_rk AND eve.day = a.day - 1
    UNION ALL
    SELECT a.day, a.account_rk, a.currency_rk,
        d.balance_out + sign * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)),
        d.balance_out_rub
            + sign * (coalesce(reduced_cource_debet, 0) - coalesce(reduced_cource_credit, 0)),
        true
    FROM days d
    JOIN $account_days a ON a.account_rk = d.account_rk AND a.day = d.oper_date + 1
    LEFT JOIN $turnover_period t ON t.account_rk = a.account_rk AND t.oper_date = a.day)
SELECT * EXCLUDE (shown) FROM days WHERE shown
