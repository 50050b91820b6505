-- One line per account, version of its ledger account and day with turnover.
WITH lines AS (
    SELECT l.chapter, a.account_number[1:5] AS ledger_account, a.char_type AS characteristic,
        s.balance_out_rub AS opened, c.balance_out_rub AS closed, t.oper_date IS NULL AS idle,
        t.reduced_cource_debet AS debits, t.reduced_cource_credit AS credits
    FROM $balance_period c
    JOIN $balance_seed s ON s.account_rk = c.account_rk
    JOIN $stored_accounts a ON a.account_rk = c.account_rk
    JOIN $stored_chart l ON l.ledger_account = a.account_number[1:5]::INTEGER
    LEFT JOIN $turnover_period t ON t.account_rk = c.account_rk
    WHERE c.oper_date = DATE '2018-01-31' AND a.data_actual_date IN (FROM $january)
        AND a.currency_code IN ('810', '643'))
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date,
    chapter, ledger_account, characteristic,
    round(sum(opened))::DECIMAL(23, 0) AS balance_in_rub, 0::DECIMAL(23, 0) AS balance_in_val,
    round(sum(opened))::DECIMAL(23, 0) AS balance_in_total,
    round(sum(if(idle, 0, debits)))::DECIMAL(23, 0) AS turn_deb_rub,
    0::DECIMAL(23, 0) AS turn_deb_val, round(sum(debits))::DECIMAL(23, 0) AS turn_deb_total,
    round(sum(if(idle, 0, credits)))::DECIMAL(23, 0) AS turn_cre_rub,
    0::DECIMAL(23, 0) AS turn_cre_val, round(sum(credits))::DECIMAL(23, 0) AS turn_cre_total,
    round(sum(closed))::DECIMAL(23, 0) AS balance_out_rub, 0::DECIMAL(23, 0) AS balance_out_val,
    round(sum(closed))::DECIMAL(23, 0) AS balance_out_total
FROM lines
GROUP BY chapter, ledger_account, characteristic
