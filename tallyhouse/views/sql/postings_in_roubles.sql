SELECT * EXCLUDE (debet_ledger, credit_ledger, debet_currency_rk, debet_reduced_cource),
    (debet_rub - credit_rub)::DECIMAL(28, 10) AS difference_rub
FROM $valued_postings
