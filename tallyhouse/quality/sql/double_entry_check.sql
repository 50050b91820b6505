SELECT oper_date, count(*) AS posting_count,
    count(*) FILTER (debet_amount IS NULL OR credit_amount IS NULL) AS incomplete_count,
    count(*) FILTER (abs(v.debet_rub - v.credit_rub) > 1) AS unbalanced_count,
    sum(coalesce(v.debet_rub, 0))::DECIMAL(28, 10) AS debet_rub,
    sum(coalesce(v.credit_rub, 0))::DECIMAL(28, 10) AS credit_rub,
    sum(coalesce(v.debet_rub, 0) - coalesce(v.credit_rub, 0))::DECIMAL(28, 10) AS difference_rub
FROM $valued_postings v GROUP BY oper_date
