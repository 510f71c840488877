WITH both_engines AS (
    SELECT ad_group_id, stat_date, ad_clicks AS on_google, cost_micros FROM search_stats
    UNION ALL BY NAME
    SELECT ad_group_id, stat_date, ad_clicks AS on_bing, cost_inr FROM keyword_stats
)
SELECT product, date_trunc('month', stat_date)::DATE AS stat_month,
    coalesce(sum(on_google), 0)::BIGINT AS google_clicks,
    round(coalesce(sum(cost_micros), 0) / 1000000)::BIGINT AS google_inr,
    coalesce(sum(cost_micros), 0) / 1000000 / nullif(sum(on_google), 0) AS google_cpc,
    coalesce(sum(on_bing), 0)::BIGINT AS bing_clicks,
    round(coalesce(sum(cost_inr), 0))::BIGINT AS bing_inr,
    coalesce(sum(cost_inr), 0)::DOUBLE / nullif(sum(on_bing), 0) AS bing_cpc
FROM both_engines LEFT JOIN mapped_products USING (ad_group_id)
GROUP BY ALL
