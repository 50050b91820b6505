SELECT * EXCLUDE (load_date, outcome) FROM $screened_postings
WHERE outcome = 'stored' AND (load_date <= DATE '2018-02-01' OR oper_date IN (FROM $january))
