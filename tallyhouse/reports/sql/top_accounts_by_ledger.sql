SELECT ledger_account,
    (row_number() OVER (ledger ORDER BY turnover_rub DESC, account_rk))::INTEGER AS place,
    account_rk, turnover_rub,
    turnover_rub::DOUBLE / nullif(sum(turnover_rub) OVER ledger, 0)::DOUBLE AS share
FROM (SELECT *, (turn_deb + turn_cre)::DECIMAL(28, 10) AS turnover_rub
      FROM $reported_accounts WHERE has_turnover)
WINDOW ledger AS (PARTITION BY ledger_account)
QUALIFY place <= 10
