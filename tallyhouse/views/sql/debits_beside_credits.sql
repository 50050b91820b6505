SELECT account_rk, sum(debet_amount)::DECIMAL(23, 2) AS debet_amount,
    sum(credit_amount)::DECIMAL(23, 2) AS credit_amount
FROM $daily_totals GROUP BY account_rk
