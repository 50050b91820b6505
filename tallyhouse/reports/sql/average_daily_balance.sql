-- The average is rounded in whole numbers, since dividing decimals would go through doubles.
WITH summed AS (
    SELECT account_rk, count(*)::INTEGER AS day_count,
        replace(sum(balance_out_rub)::VARCHAR, '.', '')::HUGEINT AS units,
        min(balance_out_rub) AS min_rub, max(balance_out_rub) AS max_rub,
        first(oper_date ORDER BY balance_out_rub DESC, oper_date) AS peak_date
    FROM $balance_active_accounts GROUP BY account_rk)
SELECT account_rk, day_count,
    ((sign(units) * ((abs(units) // day_count + 50000000) // 100000000))::DECIMAL(25, 0) * 0.01)
        ::DECIMAL(23, 2) AS average_rub,
    min_rub, max_rub, peak_date
FROM summed
