WITH totals AS (
    SELECT campaign_id, date_trunc('week', stat_date)::DATE - days_back AS window_start,
        coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
    FROM search_stats, (VALUES (0), (7), (14), (21)) w(days_back)
    GROUP BY ALL
)
SELECT *, cost_micros / 1000000 / nullif(ad_clicks, 0) AS cpc_inr, 100 * ad_clicks / nullif(impressions, 0) AS ctr_pct
FROM totals
