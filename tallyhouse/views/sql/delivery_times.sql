SELECT load_date, count(*) AS row_count, load_date::TIMESTAMP AS execution_datetime,
    epoch(load_date)::BIGINT AS epoch_seconds, strftime(load_date, '%Y-%m-%dT%H:%M:%S') AS iso_text
FROM ft_posting_f GROUP BY load_date
