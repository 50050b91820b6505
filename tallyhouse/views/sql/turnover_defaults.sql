SELECT oper_date, account_rk, coalesce(debet_amount, 0) AS debet_amount,
    coalesce(credit_amount, 0) AS credit_amount, rate
FROM $rated_totals
