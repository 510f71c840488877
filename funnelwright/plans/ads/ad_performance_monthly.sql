SELECT spend_key, product, stat_month, sum(ad_clicks)::BIGINT AS ad_clicks, sum(impressions)::BIGINT AS impressions,
    round(sum(cost_micros) / 1000000)::BIGINT AS spend_inr,
    round(sum(cost_micros) / nullif(1000000 * sum(ad_clicks), 0))::BIGINT AS cpc_inr,
    round(10000 * sum(ad_clicks) / nullif(sum(impressions), 0)) / 100 AS ctr_pct
FROM search_stats JOIN ad_targets USING (campaign_id, ad_group_id)
WHERE year(stat_date) >= 2024
GROUP BY ALL
