SELECT row_number() OVER (ORDER BY account_rk NULLS LAST, effective_date NULLS LAST,
                          account_in_sum NULLS LAST, account_out_sum NULLS LAST) AS line_no, *
FROM rd_account_balance
