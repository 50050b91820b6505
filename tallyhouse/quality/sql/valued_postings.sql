-- Every posting with the ledger account and the rouble value of each side.
SELECT p.*, d.account_number[1:5] AS debet_ledger, c.account_number[1:5] AS credit_ledger,
    d.currency_rk AS debet_currency_rk, d.reduced_cource AS debet_reduced_cource,
    (p.debet_amount::DECIMAL(23, 2) * d.rate)::DECIMAL(28, 10) AS debet_rub,
    (p.credit_amount::DECIMAL(23, 2) * c.rate)::DECIMAL(28, 10) AS credit_rub
FROM $stored_postings p
LEFT JOIN $rated_totals d ON d.oper_date = p.oper_date AND d.account_rk = p.debet_account_rk
LEFT JOIN $rated_totals c ON c.oper_date = p.oper_date AND c.account_rk = p.credit_account_rk
