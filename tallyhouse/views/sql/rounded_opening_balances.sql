SELECT account_rk, balance_out_rub, round(balance_out_rub)::DECIMAL(23, 0) AS whole,
    round(balance_out_rub, 1)::DECIMAL(23, 1) AS to_tenths
FROM $balance_seed
