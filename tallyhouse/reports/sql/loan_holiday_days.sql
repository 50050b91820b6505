WITH holidays AS (
    SELECT deal_rk, loan_holiday_start_date AS starts, loan_holiday_last_possible_date AS allowed,
        coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date) AS ends
    FROM rd_loan_holiday WHERE deal_rk IS NOT NULL AND starts <= ends),
days AS (
    SELECT deal_rk, starts + step::INTEGER AS day, max(ends - allowed) AS overrun
    FROM (SELECT *, unnest(generate_series(0, ends - starts)) AS step FROM holidays) GROUP BY 1, 2)
SELECT deal_rk, count(*)::INTEGER AS holiday_days,
    (count(*) FILTER (previous IS DISTINCT FROM day - 1))::INTEGER AS spell_count,
    min(day) AS first_date, max(day) AS last_date,
        greatest(max(overrun), 0)::INTEGER AS overrun_days
FROM (SELECT *, lag(day) OVER (PARTITION BY deal_rk ORDER BY day) AS previous FROM days)
GROUP BY deal_rk
