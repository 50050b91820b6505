WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount
        ORDER BY oper_date) AS place
    FROM $stored_postings
    WHERE debet_account_rk <> credit_account_rk AND debet_amount > 0 AND credit_amount > 0)
SELECT o.oper_date, o.debet_account_rk, o.credit_account_rk, o.debet_amount, o.credit_amount,
    r.oper_date AS reversal_date, (r.oper_date - o.oper_date)::INTEGER AS days_between
FROM numbered o
JOIN numbered r ON r.place = o.place
    AND r.debet_account_rk = o.credit_account_rk AND r.credit_account_rk = o.debet_account_rk
    AND r.debet_amount = o.credit_amount AND r.credit_amount = o.debet_amount
WHERE (o.oper_date, o.debet_account_rk) < (r.oper_date, r.debet_account_rk)
