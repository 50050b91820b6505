SELECT d.* EXCLUDE (deal_num, effective_from_date, effective_to_date, load_date),
    deal_num AS deal_number, NULL::VARCHAR AS product_name, h.* EXCLUDE (deal_rk)
FROM rd_deal_info d LEFT JOIN rd_loan_holiday h ON false
