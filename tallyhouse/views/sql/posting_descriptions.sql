SELECT oper_date,
    format('{} Dt {} Ct {} {}', oper_date, debet_account_rk, credit_account_rk,
           debet_amount::VARCHAR) AS description
FROM $stored_postings
