WITH positions AS (
    SELECT oper_date, b.currency_rk, count(*) AS account_count,
        sum(if(sign = 1, balance_out, 0))::DECIMAL(23, 2) AS active_balance,
        sum(if(sign = 1, 0, balance_out))::DECIMAL(23, 2) AS passive_balance,
        sum(sign * balance_out)::DECIMAL(23, 2) AS net_position,
        sum(sign * balance_out_rub)::DECIMAL(28, 10) AS net_position_rub
    FROM $balance_active_accounts b
    JOIN $account_days a ON a.account_rk = b.account_rk AND a.day = b.oper_date
    GROUP BY 1, 2)
SELECT today.*, (today.net_position - eve.net_position)::DECIMAL(23, 2) AS day_change
FROM positions today
LEFT JOIN positions eve
    ON eve.currency_rk = today.currency_rk AND eve.oper_date = today.oper_date - 1
