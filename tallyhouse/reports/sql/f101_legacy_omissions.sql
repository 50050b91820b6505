WITH histories AS (
    SELECT account_rk, count(*) AS versions, min(data_actual_date) AS opened
    FROM $stored_accounts GROUP BY account_rk)
SELECT account_rk, ledger_account,
    CASE WHEN NOT in_roubles THEN 'foreign_currency'
         WHEN versions > 1 THEN 'several_versions'
         WHEN opened < DATE '2018-01-01' THEN 'opened_earlier'
         WHEN s.oper_date IS NULL THEN 'no_opening_balance'
         WHEN ledger_account::INTEGER NOT IN (SELECT c.ledger_account FROM $stored_chart c)
             THEN 'not_in_chart' END AS reason,
    s.balance_out_rub AS balance_in
FROM $reported_accounts JOIN histories USING (account_rk)
LEFT JOIN $balance_seed s USING (account_rk)
WHERE reason IS NOT NULL
