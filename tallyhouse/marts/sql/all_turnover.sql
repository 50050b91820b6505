SELECT oper_date, account_rk,
    debet_amount, (debet_amount * rate)::DECIMAL(28, 10) AS reduced_cource_debet,
    credit_amount, (credit_amount * rate)::DECIMAL(28, 10) AS reduced_cource_credit
FROM $rated_totals
