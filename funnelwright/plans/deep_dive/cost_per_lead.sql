SELECT spend_key, period, source_name AS engine, if(brand, 'Brand', 'Non-Brand') AS brand_flag, product,
    round(sum(credited_leads))::BIGINT AS leads,
    round(sum(cost_usd) FILTER (NOT suspect))::BIGINT AS spend_usd,
    (sum(cost_usd) FILTER (NOT suspect))::DOUBLE / nullif(sum(credited_leads), 0) AS cpl_usd,
    suspect AS cost_withheld
FROM spend_rows
WHERE paid AND all_leads AND theme IS NOT NULL AND period IS NOT NULL
GROUP BY ALL
