SELECT table_name, effective_from_date, effective_to_date, count(*) AS row_count
FROM (SELECT 'rd_deal_info' AS table_name, * FROM rd_deal_info
      UNION ALL BY NAME SELECT 'rd_loan_holiday' AS table_name, * FROM rd_loan_holiday
      UNION ALL BY NAME SELECT 'rd_product_info' AS table_name, * FROM rd_product_info
      UNION ALL BY NAME SELECT 'loan_holiday_mart' AS table_name, * FROM $loan_holiday_mart)
GROUP BY ALL
