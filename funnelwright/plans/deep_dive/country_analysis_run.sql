WITH own(country, locale) AS (
    VALUES ('Italy', 'it'), ('Saudi Arabia', 'sa'), ('Germany', 'de'), ('France', 'fr'), ('Brazil', 'br')
),
people AS (
    SELECT l.* REPLACE (own.country AS country), coalesce(brand, false) AS is_brand,
        if(converted, email, NULL) AS buyer, if(converted, lead_id, NULL) AS sale,
        year(created_date) BETWEEN 2024 AND 2026 AS in_years,
        coalesce(if(first_source = 'google / cpc' AND NOT brand, product7, product5), first_theme) AS theme_product,
        starts_with(lower(landing_url) || '/', '/' || locale || '/') AS is_own_page
    FROM lead_rows l JOIN own ON lower(own.country) = country_key LEFT JOIN theme_labels USING (first_theme)
    WHERE qualified
),
paid_spend AS (SELECT * FROM spend_rows JOIN own ON country = spend_key WHERE paid),
booked AS (SELECT * FROM paid_spend WHERE all_leads AND theme IS NOT NULL AND period IS NOT NULL),
grains(by_product) AS (VALUES (true), (false)),
part_rows(country, part_name, leads, conversions, spend_usd) AS (
    SELECT country, 'channel_profile', count(DISTINCT email), NULL, NULL
    FROM people WHERE in_years GROUP BY country, first_source
    UNION ALL
    SELECT country, 'top_paid_themes', count(DISTINCT email), count(DISTINCT buyer), NULL
    FROM people WHERE in_years AND paid GROUP BY country, first_source, first_theme
    QUALIFY row_number() OVER (
        PARTITION BY country ORDER BY count(DISTINCT email) DESC, first_source, first_theme NULLS FIRST) <= 50
    UNION ALL
    SELECT country, 'brand_variant_audit', count(DISTINCT email), NULL, NULL
    FROM (
        SELECT country, first_theme AS theme, email FROM people WHERE paid AND NOT brand
        UNION ALL SELECT country, theme, NULL FROM paid_spend WHERE NOT brand
    )
    WHERE contains(lower(theme), 'brand') GROUP BY country, theme
    UNION ALL
    SELECT country, 'country_deep_dive_report', count(DISTINCT email), count(DISTINCT buyer), NULL
    FROM (
        SELECT *, unnest([
            if(paid_search, ['paid', first_source, is_brand::VARCHAR], NULL),
            if(paid_search AND first_theme IS NOT NULL, ['product', first_source, is_brand::VARCHAR, theme_product], NULL),
            ['first_source', first_source],
            ['traffic_group', traffic_group],
            if(organic, ['locality', is_local::VARCHAR], NULL)
        ]) AS cell
        FROM people WHERE period IS NOT NULL
    )
    WHERE cell IS NOT NULL GROUP BY country, period, cell
    UNION ALL
    SELECT country, 'country_deep_dive_report', round(sum(credited_leads)), NULL, round(sum(cost_usd))
    FROM booked, grains GROUP BY country, period, source_name, brand, by_product, if(by_product, product, NULL)
    UNION ALL
    SELECT country, 'country_efficiency_report', NULL, count(DISTINCT buyer), round(sum(cost))
    FROM (
        SELECT country, period, source_name, brand, by_product, if(by_product, product, NULL) AS item,
            if(suspect, NULL, cost_usd) AS cost, NULL AS buyer
        FROM booked, grains
        UNION ALL
        SELECT country, period, first_source, is_brand, false, NULL, NULL, buyer
        FROM people WHERE paid_search AND period IS NOT NULL
    )
    GROUP BY country, period, source_name, brand, by_product, item
    UNION ALL
    SELECT country, 'country_trend_report', count(DISTINCT lead_id), count(DISTINCT sale), NULL
    FROM people WHERE paid_search AND NOT brand AND period IS NOT NULL GROUP BY country, created_month, first_source
    UNION ALL
    SELECT country, 'country_trend_report', round(sum(credited_leads)), NULL, round(sum(cost_usd))
    FROM booked WHERE source_name = 'google / cpc' AND NOT brand AND product IN ('ALPHA', 'BETA', 'KAPPA', 'GAM')
    GROUP BY country, spend_month, product
    UNION ALL
    SELECT spend_key, 'country_trend_report', NULL, NULL, NULL
    FROM search_stats JOIN ad_targets USING (campaign_id, ad_group_id)
    WHERE product = 'ALPHA' AND year(stat_date) >= 2024 GROUP BY spend_key, stat_month
    UNION ALL
    SELECT country, 'country_locale_pages', NULL, NULL, NULL
    FROM people
    WHERE period IS NOT NULL AND landing_url IS NOT NULL AND first_source IN ('google / organic', 'bing / organic')
    GROUP BY country, url_path, is_own_page HAVING count(DISTINCT (period, lead_id)) >= 5
    QUALIFY row_number() OVER (PARTITION BY country) <= 40
)
SELECT country, part_name, count(r.country) AS row_count, coalesce(sum(leads), 0)::BIGINT AS leads_sum,
    coalesce(sum(conversions), 0)::BIGINT AS conversions_sum, coalesce(sum(spend_usd), 0)::BIGINT AS spend_sum
FROM (
    SELECT country, unnest(['channel_profile', 'top_paid_themes', 'brand_variant_audit', 'country_deep_dive_report',
        'country_efficiency_report', 'country_trend_report', 'country_locale_pages']) AS part_name
    FROM own
)
LEFT JOIN part_rows r USING (country, part_name)
GROUP BY ALL
