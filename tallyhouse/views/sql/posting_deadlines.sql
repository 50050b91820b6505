SELECT oper_date, count(*) AS posting_count, oper_date - day(oper_date)::INTEGER AS opening_date,
    last_day(oper_date) + 1 AS run_date, (run_date - oper_date)::INTEGER AS days_left
FROM $stored_postings GROUP BY oper_date
