SELECT client_rk, effective_from_date, count(*) AS row_count,
    count(DISTINCT (effective_to_date, client_name, client_type_cd, department_rk, address))
        AS variant_count
FROM dm_client GROUP BY ALL HAVING row_count > 1
