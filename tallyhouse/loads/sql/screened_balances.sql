-- Every delivered balance, with what the load does to it.
WITH parsed AS (
    SELECT load_date, account_rk, currency_rk, balance_out,
        CASE WHEN regexp_full_match(on_date, '\d\d\.\d\d\.\d{4}') AND on_date NOT LIKE '%0000'
             THEN try_strptime(on_date, '%d.%m.%Y')::DATE END AS day,
        account_rk IS NULL OR coalesce(on_date, '') = '' AS dropped
    FROM ft_balance_f)
SELECT load_date, day AS on_date, account_rk, currency_rk, balance_out,
    CASE WHEN dropped THEN 'dropped'
         WHEN day IS NULL THEN 'rejected'
         WHEN count(DISTINCT (currency_rk, balance_out))
              OVER (PARTITION BY load_date, day, account_rk) > 1 THEN 'rejected'
         ELSE 'stored' END AS outcome
FROM parsed
