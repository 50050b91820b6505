SELECT * EXCLUDE (load_date) FROM rd_deal_info QUALIFY load_date > min(load_date) OVER ()
