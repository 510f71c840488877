SELECT stat_month, campaign_id, ad_group_id, campaign_name, ad_group_name, count(DISTINCT stat_date) AS active_days,
    sum(ad_clicks)::BIGINT AS ad_clicks, sum(impressions)::BIGINT AS impressions, sum(cost_micros)::BIGINT AS cost_micros
FROM search_stats
JOIN (SELECT campaign_id, first(normal_name ORDER BY snapshot_date DESC) AS campaign_name FROM campaign_rows GROUP BY ALL)
    USING (campaign_id)
JOIN (SELECT ad_group_id, first(normal_name ORDER BY snapshot_date DESC) AS ad_group_name FROM ad_group_rows GROUP BY ALL)
    USING (ad_group_id)
GROUP BY ALL
