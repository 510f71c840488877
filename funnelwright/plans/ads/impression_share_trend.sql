WITH shares AS (
    SELECT product, stat_month, sum(impressions)::BIGINT AS impressions,
        sum(impressions / impression_share) AS eligible_impressions,
        100 * sum(impressions) / sum(impressions / impression_share) AS share_pct
    FROM search_stats LEFT JOIN mapped_products USING (ad_group_id)
    WHERE impressions > 0 AND impression_share > 0 AND impression_share <= 1
    GROUP BY ALL
)
SELECT now.*, past.share_pct AS prior_share_pct
FROM shares now
LEFT JOIN shares past ON past.product IS NOT DISTINCT FROM now.product AND past.stat_month + INTERVAL 1 YEAR = now.stat_month
