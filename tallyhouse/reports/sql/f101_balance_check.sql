SELECT * EXCLUDE (in_roubles, has_turnover),
    (balance_out - balance_in - if(characteristic = 'А', 1, -1) * (turn_deb - turn_cre))
        ::DECIMAL(28, 10) AS difference
FROM $reported_accounts WHERE difference <> 0
