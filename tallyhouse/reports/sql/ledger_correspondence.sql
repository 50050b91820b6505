SELECT debet_ledger, credit_ledger, count(*) AS posting_count,
    sum(coalesce(debet_rub, 0))::DECIMAL(28, 10) AS debet_rub,
    sum(coalesce(credit_rub, 0))::DECIMAL(28, 10) AS credit_rub
FROM $valued_postings WHERE oper_date IN (FROM $january) GROUP BY 1, 2
