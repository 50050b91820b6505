WITH chapters AS (
    SELECT ledger_account AS number, chapter FROM $stored_chart
    WHERE start_date <= DATE '2018-01-31' AND (end_date IS NULL OR end_date >= DATE '2018-01-01')
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date,
    chapter, ledger_account, characteristic,
    round(sum(if(in_roubles, balance_in, 0)))::DECIMAL(23, 0) AS balance_in_rub,
    round(sum(if(in_roubles, 0, balance_in)))::DECIMAL(23, 0) AS balance_in_val,
    round(sum(balance_in))::DECIMAL(23, 0) AS balance_in_total,
    round(sum(if(in_roubles, turn_deb, 0)))::DECIMAL(23, 0) AS turn_deb_rub,
    round(sum(if(in_roubles, 0, turn_deb)))::DECIMAL(23, 0) AS turn_deb_val,
    round(sum(turn_deb))::DECIMAL(23, 0) AS turn_deb_total,
    round(sum(if(in_roubles, turn_cre, 0)))::DECIMAL(23, 0) AS turn_cre_rub,
    round(sum(if(in_roubles, 0, turn_cre)))::DECIMAL(23, 0) AS turn_cre_val,
    round(sum(turn_cre))::DECIMAL(23, 0) AS turn_cre_total,
    round(sum(if(in_roubles, balance_out, 0)))::DECIMAL(23, 0) AS balance_out_rub,
    round(sum(if(in_roubles, 0, balance_out)))::DECIMAL(23, 0) AS balance_out_val,
    round(sum(balance_out))::DECIMAL(23, 0) AS balance_out_total
FROM $reported_accounts LEFT JOIN chapters ON number = ledger_account::INTEGER
GROUP BY chapter, ledger_account, characteristic
