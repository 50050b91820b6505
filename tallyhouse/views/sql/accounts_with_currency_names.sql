SELECT account_rk, coalesce(code_iso_char, '-1') AS currency_name, department_rk
FROM rd_account
LEFT JOIN (FROM md_currency_d QUALIFY load_date = max(load_date) OVER ())
    ON currency_code = currency_cd
