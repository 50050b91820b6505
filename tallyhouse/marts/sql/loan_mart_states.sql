-- The loan-holiday mart from the first deliveries only (not reloaded), and from all of them.
WITH deals AS (
    SELECT *, true AS reloaded FROM $distinct_deals
    UNION
    SELECT * EXCLUDE (load_date), false FROM rd_deal_info
    WHERE load_date = (SELECT min(load_date) FROM rd_deal_info)),
products AS (
    SELECT *, true AS reloaded FROM rd_product_info
    UNION ALL
    SELECT *, false FROM rd_product_info
    WHERE load_date = (SELECT min(load_date) FROM rd_product_info))
SELECT deals.reloaded, deals.effective_from_date AS deal_effective_date,
    deals.* EXCLUDE (reloaded, effective_from_date, effective_to_date, deal_num),
    deal_num AS deal_number, product_name, h.* EXCLUDE (deal_rk)
FROM deals
LEFT JOIN rd_loan_holiday h
    ON h.deal_rk = deals.deal_rk AND h.effective_from_date = deals.effective_from_date
LEFT JOIN products p ON p.reloaded = deals.reloaded AND p.product_rk = deals.product_rk
    AND p.effective_from_date = deals.effective_from_date
