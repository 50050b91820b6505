-- Every delivered currency version, with what the load does to it.
WITH parsed AS (
    SELECT load_date, currency_rk, nullif(currency_code, '') AS code,
        nullif(code_iso_char, '') AS letters,
        CASE WHEN regexp_full_match(data_actual_date, '\d{4}-\d\d-\d\d')
            AND data_actual_date NOT LIKE '0000%'
             THEN try_strptime(data_actual_date, '%Y-%m-%d')::DATE END AS starts,
        CASE WHEN regexp_full_match(data_actual_end_date, '\d{4}-\d\d-\d\d')
            AND data_actual_end_date NOT LIKE '0000%'
             THEN try_strptime(data_actual_end_date, '%Y-%m-%d')::DATE END AS ends,
        currency_rk IS NULL OR coalesce(data_actual_date, '') = '' AS dropped,
        (dropped OR starts IS NULL OR (data_actual_end_date <> '' AND ends IS NULL)
         OR length(code) > 25 OR length(letters) > 3) IS NOT TRUE AS sound
    FROM md_currency_d)
SELECT load_date, currency_rk, starts AS data_actual_date, ends AS data_actual_end_date,
    code AS currency_code, letters AS code_iso_char,
    sound,
    CASE WHEN dropped THEN 'dropped'
         WHEN NOT sound THEN 'rejected'
         WHEN count(DISTINCT (ends, code, letters))
              OVER (PARTITION BY sound, load_date, starts, currency_rk) > 1 THEN 'rejected'
         ELSE 'stored' END AS outcome
FROM parsed
