SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM rd_deal_info
