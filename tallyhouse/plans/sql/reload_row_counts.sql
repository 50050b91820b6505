WITH counts(table_name, rows_before, rows_after) AS (
    SELECT 'rd_deal_info',
        count(*) FILTER (load_date = (SELECT min(load_date) FROM rd_deal_info)), count(*)
    FROM rd_deal_info
    UNION ALL
    SELECT 'rd_product_info',
        count(*) FILTER (load_date = (SELECT min(load_date) FROM rd_product_info)), count(*)
    FROM rd_product_info
    UNION ALL
    SELECT 'rd_loan_holiday', count(*), count(*) FROM rd_loan_holiday
    UNION ALL
    SELECT 'loan_holiday_mart', count(*) FILTER (NOT reloaded), count(*) FILTER (reloaded)
    FROM $loan_mart_states)
SELECT *, rows_after - rows_before AS rows_added FROM counts
