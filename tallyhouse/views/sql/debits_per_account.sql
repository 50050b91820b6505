SELECT debet_account_rk AS account_rk, sum(debet_amount)::DECIMAL(23, 2) AS debet_amount
FROM $stored_postings GROUP BY 1
