SELECT spend_key, spend_month,
    coalesce(sum(cost_usd) FILTER (paid AND all_leads), 0)::DECIMAL(28, 2) AS deep_dive_usd,
    coalesce(sum(cost_usd) FILTER (paid AND NOT suspect), 0)::DECIMAL(28, 2) AS scorecard_usd,
    coalesce(sum(cost_usd) FILTER (all_leads AND product IN (SELECT spend_product FROM product_families)), 0)::DECIMAL(28, 2)
        AS family_usd,
    coalesce(sum(cost_usd) FILTER (paid AND NOT all_leads), 0)::DECIMAL(28, 2) AS other_type_usd,
    coalesce(sum(cost_usd) FILTER (paid AND suspect), 0)::DECIMAL(28, 2) AS suspect_usd
FROM spend_rows
WHERE NOT brand AND spend_month IS NOT NULL
GROUP BY ALL
