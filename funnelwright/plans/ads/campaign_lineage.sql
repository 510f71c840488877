WITH RECURSIVE names AS (
    SELECT DISTINCT campaign_id, nullif(normal_name, '') AS name FROM campaign_rows
),
reached(campaign_id, origin) AS (
    SELECT campaign_id, campaign_id FROM names
    UNION
    SELECT b.campaign_id, origin
    FROM reached JOIN names a USING (campaign_id) JOIN names b ON b.name = a.name AND b.campaign_id > origin
),
members AS (
    SELECT campaign_id, min(origin) AS lineage_id FROM reached GROUP BY ALL
)
SELECT campaign_id, lineage_id, lineage_campaigns, lineage_names, coalesce(cost, 0)::BIGINT AS lineage_cost_micros
FROM members
JOIN (
    SELECT lineage_id, count(DISTINCT campaign_id) AS lineage_campaigns, count(DISTINCT name) AS lineage_names
    FROM members JOIN names USING (campaign_id)
    GROUP BY ALL
) USING (lineage_id)
LEFT JOIN (SELECT lineage_id, sum(cost_micros) AS cost FROM members JOIN ad_stats USING (campaign_id) GROUP BY ALL)
    USING (lineage_id)
