SELECT *, if(account_rk IS NULL, NULL, account_rk IN (SELECT account_rk FROM $rouble_versions))
    AS in_roubles
FROM ft_balance_f
