WITH counted AS (
    SELECT deal_rk, effective_from_date,
        (SELECT count(*) FROM rd_loan_holiday h
         WHERE h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date) AS holidays,
        (SELECT count(*) FROM rd_product_info p
         WHERE p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date)
            AS products
    FROM $distinct_deals d WHERE deal_rk IS NOT NULL AND effective_from_date IS NOT NULL)
SELECT deal_rk, effective_from_date, count(*) AS deal_rows, max(holidays) AS holiday_rows,
    max(products) AS product_rows,
    sum(greatest(holidays, 1) * greatest(products, 1))::BIGINT AS mart_rows
FROM counted GROUP BY 1, 2 HAVING mart_rows > 1
