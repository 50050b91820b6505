SELECT table_name, load_date, column_name, count(*) AS row_count,
    count(*) - count(value) AS null_count
FROM $delivered_values
GROUP BY ALL
