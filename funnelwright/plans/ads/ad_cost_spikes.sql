WITH days AS (
    SELECT campaign_id, stat_date, sum(cost) AS cost, first(ad_group_id ORDER BY cost DESC, ad_group_id) AS top_ad_group_id
    FROM (
        SELECT campaign_id, stat_date, ad_group_id, sum(cost_micros) AS cost
        FROM search_stats
        WHERE cost_micros IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT d.campaign_id, d.stat_date, d.cost::BIGINT AS cost_micros, count(*) AS baseline_days,
    avg(b.cost) AS baseline_micros, d.top_ad_group_id
FROM days d JOIN days b ON b.campaign_id = d.campaign_id AND d.stat_date - b.stat_date BETWEEN 1 AND 28
GROUP BY d.campaign_id, d.stat_date, d.cost, d.top_ad_group_id
HAVING count(*) >= 7 AND sum(b.cost) > 0 AND d.cost * count(*) > 3 * sum(b.cost)
