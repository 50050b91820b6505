WITH delivered AS (FROM md_account_d UNION ALL FROM md_account_d_feb),
versions AS (WITH md_account_d AS (FROM delivered) FROM $(stored_accounts)),
february AS (
    SELECT account_rk, account_number[1:5] AS ledger_account, char_type AS characteristic
    FROM versions
    WHERE data_actual_date <= DATE '2018-02-28' AND data_actual_end_date >= DATE '2018-02-01'
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1),
parts AS (
    SELECT j.ledger_account, j.characteristic, balance_out AS closing,
        if(f.account_rk IS NULL, balance_out, 0) AS gone,
        if(j.ledger_account <> f.ledger_account OR j.characteristic <> f.characteristic,
           balance_out, 0) AS moved_out, 0 AS moved_in, 0 AS opening
    FROM $reported_accounts j LEFT JOIN february f ON f.account_rk = j.account_rk
    UNION ALL
    SELECT f.ledger_account, f.characteristic, 0, 0, 0,
        if(j.ledger_account <> f.ledger_account OR j.characteristic <> f.characteristic,
           balance_out, 0), coalesce(balance_out, 0)
    FROM february f LEFT JOIN $reported_accounts j ON f.account_rk = j.account_rk)
SELECT ledger_account, characteristic, sum(closing)::DECIMAL(28, 10) AS closing_rub,
    sum(gone)::DECIMAL(28, 10) AS left_rub, sum(moved_out)::DECIMAL(28, 10) AS moved_out_rub,
    sum(moved_in)::DECIMAL(28, 10) AS moved_in_rub, sum(opening)::DECIMAL(28, 10) AS opening_rub
FROM parts GROUP BY ledger_account, characteristic
