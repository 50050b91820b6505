SELECT deal_rk, deal_name, substr(deal_name, 1, 40) AS fitted_name,
    coalesce(length(substr(deal_name, 41)), 0)::INTEGER AS lost_characters
FROM rd_deal_info
