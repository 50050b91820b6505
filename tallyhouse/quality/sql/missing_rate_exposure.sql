SELECT oper_date, currency_rk, if(rate_start IS NULL, 'no_version', 'null_rate') AS reason,
    count(*) AS account_count, sum(coalesce(debet_amount, 0))::DECIMAL(23, 2) AS debet_amount,
    sum(coalesce(credit_amount, 0))::DECIMAL(23, 2) AS credit_amount
FROM $rated_totals
WHERE oper_date IN (FROM $january) AND currency_code NOT IN ('810', '643')
    AND reduced_cource IS NULL
GROUP BY 1, 2, 3
