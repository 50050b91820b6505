SELECT account_rk, min(oper_date) AS from_date, max(oper_date) AS to_date,
    count(*)::INTEGER AS day_count, min(balance_out) AS lowest_balance,
    first(oper_date ORDER BY balance_out, oper_date) AS lowest_date
FROM (SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY oper_date) AS place
      FROM $balance_active_accounts WHERE balance_out < 0)
GROUP BY account_rk, oper_date - place::INTEGER
