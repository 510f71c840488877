SELECT family, market, created_month,
    count(DISTINCT clean_email) AS valid_leads,
    count(DISTINCT clean_email) FILTER (converted) AS valid_conversions,
    count(DISTINCT clean_email) FILTER (qualified) AS qualified_leads,
    count(DISTINCT clean_email) FILTER (qualified AND converted) AS qualified_conversions,
    count(DISTINCT clean_email) FILTER (qualified AND paid_search AND NOT brand AND converted) AS sem_conversions,
    count(DISTINCT clean_email) FILTER (qualified AND paid_search AND NOT brand) AS sem_crm_leads
FROM lead_rows JOIN product_families ON product_code = lower(product)
WHERE is_valid AND market IS NOT NULL AND created_month IS NOT NULL
GROUP BY ALL
