WITH kept AS (
    SELECT *, date_trunc('month', effective_date)::DATE AS month_start,
        account_out_sum::DECIMAL(23, 2) - account_in_sum AS movement
    FROM $balance_turnover_mart
    WHERE effective_date IS NOT NULL AND account_in_sum IS NOT NULL AND account_out_sum IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY department_rk, currency_name, account_rk, effective_date
        ORDER BY account_out_sum DESC, account_in_sum DESC) = 1),
marked AS (
    SELECT *, effective_date = max(effective_date)
        OVER (PARTITION BY month_start, department_rk, currency_name, account_rk) AS is_last
    FROM kept)
SELECT month_start, department_rk, currency_name, count(DISTINCT account_rk) AS account_count,
    sum(if(movement > 0, movement, 0))::DECIMAL(23, 2) AS inflow,
    sum(if(movement < 0, -movement, 0))::DECIMAL(23, 2) AS outflow,
    (sum(account_out_sum) FILTER (is_last))::DECIMAL(23, 2) AS closing_sum
FROM marked GROUP BY 1, 2, 3
