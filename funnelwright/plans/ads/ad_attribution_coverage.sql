WITH judged AS (
    SELECT *,
        CASE WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns) THEN 'unknown_campaign'
            WHEN ad_group_id NOT IN (SELECT ad_group_id FROM ad_groups) THEN 'unknown_ad_group'
            WHEN targets IS NULL THEN 'unlinked'
            WHEN targets > 1 THEN 'ambiguous'
            ELSE 'attributed' END AS outcome
    FROM search_stats
    LEFT JOIN (SELECT campaign_id, ad_group_id, count(*) AS targets FROM ad_targets GROUP BY ALL)
        USING (campaign_id, ad_group_id)
),
outcomes AS (
    SELECT stat_month, outcome, count(DISTINCT ad_group_id) AS ad_group_count,
        coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
    FROM judged
    GROUP BY ALL
)
SELECT *, cost_micros / nullif(sum(cost_micros) OVER (PARTITION BY stat_month), 0) AS cost_share FROM outcomes
