SELECT deal_rk, product_rk, effective_from_date, product_name
FROM $distinct_deals LEFT JOIN rd_product_info USING (product_rk, effective_from_date)
