SELECT spend_key, source_name AS engine, if(brand, 'Brand', 'Non-Brand') AS brand_flag, product, period,
    round(sum(credited_leads))::BIGINT AS leads, round(sum(cost_usd))::BIGINT AS spend_usd
FROM spend_rows
WHERE paid AND all_leads AND theme IS NOT NULL AND period IS NOT NULL
GROUP BY ALL
