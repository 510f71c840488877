SELECT c.country, 'funnel' AS section, created_month AS report_month, first_source AS item,
    count(DISTINCT lead_id) AS leads, count(DISTINCT lead_id) FILTER (converted) AS conversions
FROM lead_rows JOIN (VALUES ('Italy'), ('Saudi Arabia')) c(country) ON lower(c.country) = country_key
WHERE qualified AND paid_search AND NOT brand AND period IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT spend_key AS country, 'product_spend' AS section, spend_month AS report_month, product AS item,
    round(sum(credited_leads))::BIGINT AS leads, round(sum(cost_usd))::BIGINT AS spend_usd
FROM spend_rows
WHERE spend_key IN ('Italy', 'Saudi Arabia') AND source_name = 'google / cpc' AND all_leads AND NOT brand
    AND period IS NOT NULL AND product IN ('ALPHA', 'BETA', 'KAPPA', 'GAM')
GROUP BY ALL
UNION ALL BY NAME
SELECT spend_key AS country, 'ads' AS section, stat_month AS report_month, product AS item,
    sum(ad_clicks)::BIGINT AS ad_clicks, sum(impressions)::BIGINT AS impressions,
    round(sum(cost_micros) / 1000000)::BIGINT AS spend_inr,
    round(sum(cost_micros) / nullif(1000000 * sum(ad_clicks), 0))::BIGINT AS cpc_inr,
    round(10000 * sum(ad_clicks) / nullif(sum(impressions), 0)) / 100 AS ctr_pct
FROM search_stats JOIN ad_targets USING (campaign_id, ad_group_id)
WHERE spend_key IN ('Italy', 'Saudi Arabia') AND product = 'ALPHA' AND year(stat_date) >= 2024
GROUP BY ALL
