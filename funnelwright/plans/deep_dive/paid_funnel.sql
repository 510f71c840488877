SELECT country_key, period, first_source AS engine, brand_flag,
    count(DISTINCT email) AS leads,
    count(DISTINCT email) FILTER (converted) AS conversions,
    100 * conversions / nullif(leads, 0) AS conversion_pct
FROM (SELECT *, if(brand, 'Brand', 'Non-Brand') AS brand_flag FROM lead_rows)
WHERE qualified AND paid_search AND period IS NOT NULL
GROUP BY period, first_source, brand_flag, ROLLUP (country_key)
HAVING grouping(country_key) = 1 OR country_key IS NOT NULL
