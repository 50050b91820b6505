SELECT * EXCLUDE (load_date) FROM rd_deal_info
