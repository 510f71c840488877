SELECT market, created_month,
    count(DISTINCT clean_email) AS valid_leads,
    count(DISTINCT clean_email) FILTER (converted) AS valid_conversions,
    count(DISTINCT clean_email) FILTER (qualified) AS qualified_leads,
    count(DISTINCT clean_email) FILTER (qualified AND converted) AS qualified_conversions
FROM lead_rows
WHERE is_valid AND market IS NOT NULL AND created_month IS NOT NULL
GROUP BY ALL
