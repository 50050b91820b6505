WITH deals AS (
    SELECT effective_from_date, department_rk, deal_type_cd, deal_rk,
        coalesce(max(deal_sum), 0) AS principal, count(h.deal_rk) > 0 AS on_holiday,
        bool_or(loan_holiday_finish_flg) AS ended_early
    FROM rd_deal_info LEFT JOIN rd_loan_holiday h USING (deal_rk, effective_from_date)
    WHERE deal_rk IS NOT NULL AND effective_from_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT effective_from_date, department_rk, deal_type_cd, count(*) AS deal_count,
    sum(principal)::DECIMAL(23, 2) AS total_sum, count(*) FILTER (on_holiday) AS holiday_deals,
    sum(if(on_holiday, principal, 0))::DECIMAL(23, 2) AS holiday_sum,
    count(*) FILTER (ended_early) AS ended_early_deals
FROM deals GROUP BY 1, 2, 3
