WITH known AS (
    FROM $known_closings WHERE effective_date BETWEEN DATE '2023-08-01' AND DATE '2023-09-30'),
days AS (
    SELECT account_rk,
        unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY))::DATE
            AS day
    FROM known GROUP BY account_rk)
SELECT d.account_rk, day AS effective_date, account_out_sum, k.effective_date AS source_date,
    k.effective_date < day AS is_filled
FROM days d ASOF JOIN known k ON k.account_rk = d.account_rk AND day >= k.effective_date
