WITH valued AS (
    SELECT oper_date, currency_code IN ('810', '643') AS in_roubles,
        coalesce(debet_amount * rate, 0) AS debit, coalesce(credit_amount * rate, 0) AS credit
    FROM $rated_totals)
SELECT oper_date,
    sum(if(in_roubles, debit, 0))::DECIMAL(28, 10) AS debet_rub,
    sum(if(NOT in_roubles, debit, 0))::DECIMAL(28, 10) AS debet_val,
    sum(debit)::DECIMAL(28, 10) AS debet_total,
    sum(if(in_roubles, credit, 0))::DECIMAL(28, 10) AS credit_rub,
    sum(if(NOT in_roubles, credit, 0))::DECIMAL(28, 10) AS credit_val,
    sum(credit)::DECIMAL(28, 10) AS credit_total
FROM valued GROUP BY oper_date
