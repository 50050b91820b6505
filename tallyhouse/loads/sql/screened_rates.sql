-- Every delivered rate version, with what the load does to it.
WITH parsed AS (
    SELECT load_date, currency_rk, reduced_cource, nullif(code_iso_num, '') AS code,
        CASE WHEN regexp_full_match(data_actual_date, '\d{4}-\d\d-\d\d')
            AND data_actual_date NOT LIKE '0000%'
             THEN try_strptime(data_actual_date, '%Y-%m-%d')::DATE END AS starts,
        CASE WHEN regexp_full_match(data_actual_end_date, '\d{4}-\d\d-\d\d')
            AND data_actual_end_date NOT LIKE '0000%'
             THEN try_strptime(data_actual_end_date, '%Y-%m-%d')::DATE END AS ends,
        (currency_rk IS NULL OR starts IS NULL OR (data_actual_end_date <> '' AND ends IS NULL)
         OR length(code) > 3) IS NOT TRUE AS sound
    FROM md_exchange_rate_d)
SELECT load_date, starts AS data_actual_date, ends AS data_actual_end_date, currency_rk,
    reduced_cource, code AS code_iso_num, sound,
    CASE WHEN NOT sound THEN 'rejected'
         WHEN count(DISTINCT (ends, reduced_cource, code))
              OVER (PARTITION BY sound, load_date, starts, currency_rk) > 1 THEN 'rejected'
         ELSE 'stored' END AS outcome
FROM parsed
