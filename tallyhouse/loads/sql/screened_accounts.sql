-- Every delivered account version, with what the load does to it.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(data_actual_date, '\d{4}-\d\d-\d\d')
            AND data_actual_date NOT LIKE '0000%'
             THEN try_strptime(data_actual_date, '%Y-%m-%d')::DATE END AS starts,
        CASE WHEN regexp_full_match(data_actual_end_date, '\d{4}-\d\d-\d\d')
            AND data_actual_end_date NOT LIKE '0000%'
             THEN try_strptime(data_actual_end_date, '%Y-%m-%d')::DATE END AS ends,
        (data_actual_date <> '' AND data_actual_end_date <> '' AND account_number <> ''
         AND char_type <> '' AND currency_code <> '' AND account_rk IS NOT NULL
         AND currency_rk IS NOT NULL) IS NOT TRUE AS dropped,
        NOT dropped AND starts IS NOT NULL AND ends IS NOT NULL
            AND regexp_full_match(account_number, '[0-9]{20}')
            AND length(char_type) = 1 AND length(currency_code) <= 3 AS sound
    FROM md_account_d)
SELECT load_date, starts AS data_actual_date, ends AS data_actual_end_date, account_rk,
    account_number, char_type, currency_rk, currency_code,
    sound,
    CASE WHEN dropped THEN 'dropped'
         WHEN NOT sound THEN 'rejected'
         WHEN count(DISTINCT (ends, account_number, char_type, currency_rk, currency_code))
              OVER (PARTITION BY sound, load_date, starts, account_rk) > 1 THEN 'rejected'
         ELSE 'stored' END AS outcome
FROM parsed
