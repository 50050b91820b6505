SELECT *, (SELECT count(*) FROM $stored_accounts earlier
           WHERE earlier.account_rk = a.account_rk
               AND earlier.data_actual_date <= a.data_actual_date)::INTEGER AS version_no
FROM $stored_accounts a
