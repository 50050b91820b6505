SELECT * FROM dm_client
QUALIFY row_no = min(row_no) OVER (PARTITION BY client_rk, effective_from_date)
