WITH deals AS (
    FROM rd_deal_info
    WHERE deal_rk IS NOT NULL
        AND DATE '2023-07-31' BETWEEN effective_from_date AND effective_to_date
    QUALIFY row_number() OVER (
        PARTITION BY deal_rk
        ORDER BY effective_from_date DESC, load_date DESC, deal_sum DESC NULLS LAST,
            client_rk DESC NULLS LAST, product_rk DESC NULLS LAST) = 1),
clients AS (
    FROM dm_client WHERE DATE '2023-07-31' BETWEEN effective_from_date AND effective_to_date
    QUALIFY row_number()
        OVER (PARTITION BY client_rk ORDER BY effective_from_date DESC, row_no) = 1),
products AS (
    FROM rd_product_info WHERE DATE '2023-07-31' BETWEEN effective_from_date AND effective_to_date
    QUALIFY row_number() OVER (
        PARTITION BY product_rk
        ORDER BY effective_from_date DESC, load_date DESC, product_name DESC NULLS LAST) = 1)
SELECT deal_rk, deal_sum, client_rk, client_name, product_rk, product_name,
    EXISTS (FROM rd_loan_holiday h
            WHERE h.deal_rk = deals.deal_rk AND DATE '2023-07-31' BETWEEN loan_holiday_start_date
                AND coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date)) AS on_holiday
FROM deals LEFT JOIN clients USING (client_rk) LEFT JOIN products USING (product_rk)
