SELECT * EXCLUDE (debet_ledger, credit_ledger, debet_rub, credit_rub)
FROM $valued_postings
