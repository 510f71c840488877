WITH people AS (
    SELECT l.* REPLACE (c.country AS country), if(brand, 'Brand', 'Non-Brand') AS brand_flag,
        coalesce(if(first_source = 'google / cpc' AND NOT brand, product7, product5), first_theme) AS theme_product
    FROM lead_rows l
    JOIN (VALUES ('Italy'), ('Saudi Arabia')) c(country) ON lower(c.country) = l.country_key
    LEFT JOIN theme_labels USING (first_theme)
    WHERE qualified AND period IS NOT NULL
),
entries(section, channel, flag, item) AS (
    SELECT 'paid', first_source, brand_flag, NULL, * FROM people WHERE paid_search
    UNION ALL
    SELECT 'paid_product', first_source, brand_flag, theme_product, * FROM people WHERE paid_search AND first_theme IS NOT NULL
    UNION ALL
    SELECT 'first_source', first_source, NULL, NULL, * FROM people
    UNION ALL
    SELECT 'traffic_group', traffic_group, NULL, NULL, * FROM people
    UNION ALL
    SELECT 'locality', NULL, NULL, if(is_local, 'Local (any country page)', 'Global (EN)'), * FROM people WHERE organic
)
SELECT country, section, period, channel, flag AS brand_flag, item,
    count(DISTINCT email) AS leads, count(DISTINCT email) FILTER (converted) AS conversions, NULL::BIGINT AS spend_usd
FROM entries
GROUP BY ALL
UNION ALL
SELECT spend_key, section, period, source_name, if(brand, 'Brand', 'Non-Brand'), if(section = 'spend', NULL, product),
    round(sum(credited_leads))::BIGINT, NULL, round(sum(cost_usd))::BIGINT
FROM spend_rows, (VALUES ('spend'), ('spend_product')) s(section)
WHERE spend_key IN ('Italy', 'Saudi Arabia') AND paid AND all_leads AND theme IS NOT NULL AND period IS NOT NULL
GROUP BY ALL
