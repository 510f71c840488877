SELECT country_key, first_source AS engine, created_month,
    count(DISTINCT lead_id) AS leads, count(DISTINCT lead_id) FILTER (converted) AS conversions
FROM lead_rows
WHERE qualified AND paid_search AND NOT brand AND period IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
