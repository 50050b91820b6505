-- Debits and credits per account and day, of any month.
SELECT oper_date, account_rk, debet_amount, credit_amount
FROM (SELECT oper_date, debet_account_rk AS account_rk,
             sum(debet_amount)::DECIMAL(23, 2) AS debet_amount
      FROM $stored_postings GROUP BY 1, 2)
FULL JOIN (SELECT oper_date, credit_account_rk AS account_rk,
                  sum(credit_amount)::DECIMAL(23, 2) AS credit_amount
           FROM $stored_postings GROUP BY 1, 2) USING (oper_date, account_rk)
