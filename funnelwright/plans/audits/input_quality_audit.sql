SELECT 'leads' AS table_name,
    unnest(['repeated_row', 'no_created_date', 'no_email', 'converted_without_lag']) AS check_name,
    count(*) AS total_rows,
    unnest([
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leads)),
        count(*) FILTER (created_date IS NULL),
        count(*) FILTER (normal_email IS NULL),
        count(*) FILTER (converted AND lag_days IS NULL)
    ]) AS failed_rows
FROM lead_rows
UNION ALL
SELECT 'spend', unnest(['repeated_row', 'no_month', 'no_source', 'negative_cost']), count(*),
    unnest([
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM spend)),
        count(*) FILTER (spend_month IS NULL),
        count(*) FILTER (source_name IS NULL OR source_name = ''),
        count(*) FILTER (cost_usd < 0)
    ])
FROM spend_rows
UNION ALL
SELECT 'ad_stats', unnest(['repeated_row', 'unknown_campaign', 'unknown_ad_group']), count(*),
    unnest([
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_stats)),
        count(*) FILTER (campaign_id NOT IN (SELECT campaign_id FROM campaigns)),
        count(*) FILTER (ad_group_id NOT IN (SELECT ad_group_id FROM ad_groups))
    ])
FROM ad_stats
