WITH delivered AS (
    SELECT 'rd_deal_info' AS table_name, load_date, effective_from_date FROM rd_deal_info
    UNION ALL SELECT 'rd_product_info', load_date, effective_from_date FROM rd_product_info),
loads AS (SELECT DISTINCT table_name, load_date FROM delivered),
needed AS (
    SELECT effective_from_date, count(*) AS mart_rows
    FROM $loan_holiday_mart WHERE effective_from_date IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT *, (SELECT count(*) FROM delivered d
               WHERE d.table_name = loads.table_name AND d.load_date <= loads.load_date
                   AND d.effective_from_date = needed.effective_from_date) AS source_rows
    FROM loads, needed)
SELECT *, source_rows = 0 AS is_missing FROM counted
