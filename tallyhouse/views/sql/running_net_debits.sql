SELECT oper_date, account_rk, (debet_amount - credit_amount)::DECIMAL(23, 2) AS net_debit,
    (sum(debet_amount - credit_amount) OVER (PARTITION BY account_rk ORDER BY oper_date))
        ::DECIMAL(23, 2) AS running_net_debit
FROM $turnover_defaults
