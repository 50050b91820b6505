-- A breadth-first search over pairs of an account and a day on which money arrives there.
WITH RECURSIVE payments AS (
    SELECT DISTINCT debet_account_rk AS src, credit_account_rk AS dst, oper_date
    FROM $stored_postings WHERE debet_amount > 0),
arrivals(account_rk, day, hops) USING KEY (account_rk, day) AS (
    SELECT DISTINCT dst, oper_date, 1 FROM payments ANTI JOIN md_account_d ON account_rk = src
    UNION ALL
    SELECT DISTINCT dst, oper_date, a.hops + 1
    FROM arrivals a JOIN payments ON src = a.account_rk AND oper_date >= a.day
    ANTI JOIN recurring.arrivals seen ON seen.account_rk = dst AND seen.day = oper_date)
SELECT account_rk, min(day) AS first_date, min(hops) AS min_hops
FROM arrivals SEMI JOIN md_account_d USING (account_rk) GROUP BY account_rk
