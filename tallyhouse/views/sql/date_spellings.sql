WITH spellings AS (
    SELECT table_name, column_name, value, count(*) AS row_count,
        CASE WHEN regexp_full_match(value, '\d\d\.\d\d\.\d{4}') AND value NOT LIKE '%0000'
             THEN try_strptime(value, '%d.%m.%Y')::DATE END AS day_first,
        CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value NOT LIKE '0000%'
             THEN try_strptime(value, '%Y-%m-%d')::DATE END AS iso
    FROM $delivered_values WHERE column_name LIKE '%date' GROUP BY 1, 2, 3)
SELECT table_name, column_name, value AS text, row_count,
    if(table_name LIKE 'ft%', day_first, iso) AS day
FROM spellings WHERE value IS NOT NULL
