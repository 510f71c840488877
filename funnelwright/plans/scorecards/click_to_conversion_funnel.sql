WITH reach AS (
    SELECT market, stat_month AS report_month, sum(impressions) AS shown, sum(ad_clicks) AS clicked
    FROM search_stats
    JOIN (SELECT DISTINCT campaign_id, ad_group_id, market FROM google_links JOIN markets USING (spend_key) WHERE NOT brand)
        USING (campaign_id, ad_group_id)
    GROUP BY ALL
),
costs AS (
    SELECT market, spend_month AS report_month, round(sum(cost_usd) FILTER (NOT suspect)) AS cost, bool_or(suspect) AS suspect
    FROM spend_rows JOIN markets USING (spend_key)
    WHERE source_name = 'google / cpc' AND NOT brand AND all_leads
    GROUP BY ALL
),
people AS (
    SELECT market, created_month AS report_month,
        count(DISTINCT clean_email) AS enquired, count(DISTINCT clean_email) FILTER (converted) AS won
    FROM lead_rows
    WHERE qualified AND paid_search AND NOT brand AND first_source = 'google / cpc'
    GROUP BY ALL
)
SELECT market, report_month,
    coalesce(shown, 0)::BIGINT AS impressions, coalesce(clicked, 0)::BIGINT AS ad_clicks,
    coalesce(cost, 0)::BIGINT AS spend_usd, coalesce(suspect, false) AS cost_incomplete,
    coalesce(enquired, 0) AS leads, coalesce(won, 0) AS conversions,
    leads / nullif(ad_clicks, 0) AS leads_per_click,
    if(cost_incomplete, NULL, spend_usd / nullif(conversions, 0)) AS cost_per_conversion
FROM (SELECT market, period_month AS report_month FROM markets, period_months)
LEFT JOIN reach USING (market, report_month)
LEFT JOIN costs USING (market, report_month)
LEFT JOIN people USING (market, report_month)
