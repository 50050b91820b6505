-- Every delivered posting, with what the load does to it.
SELECT *, CASE WHEN credit_account_rk IS NULL OR debet_account_rk IS NULL THEN 'dropped'
               WHEN oper_date IS NULL THEN 'rejected'
               ELSE 'stored' END AS outcome
FROM (SELECT * REPLACE (
        CASE WHEN regexp_full_match(oper_date, '\d\d\.\d\d\.\d{4}') AND oper_date NOT LIKE '%0000'
             THEN try_strptime(oper_date, '%d.%m.%Y')::DATE END AS oper_date)
      FROM ft_posting_f)
