WITH months AS (
    SELECT source_name AS engine,
        lower(regexp_replace(campaign_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS campaign,
        lower(regexp_replace(ad_group_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS ad_group,
        spend_month, sum(cost_usd) AS booked, coalesce(sum(credited_leads), 0) AS credited,
        sum(cost_usd) FILTER (NOT suspect) AS sound_cost, bool_or(suspect) AS has_suspect
    FROM spend_rows
    WHERE paid AND all_leads AND spend_month IS NOT NULL
    GROUP BY ALL
),
leadless AS (
    SELECT *, spend_month - to_months(
        (row_number() OVER (PARTITION BY engine, campaign, ad_group ORDER BY spend_month))::INT) AS run
    FROM months
    WHERE campaign <> '' AND ad_group <> '' AND booked > 0 AND credited <= 0
),
last_leads AS (
    SELECT engine, campaign, ad_group, max(spend_month) AS last_lead FROM months WHERE credited > 0 GROUP BY ALL
)
SELECT engine, campaign AS campaign_name, ad_group AS ad_group_name,
    min(spend_month) AS first_month, max(spend_month) AS last_month, count(*)::INT AS run_months,
    coalesce(sum(sound_cost), 0)::DECIMAL(28, 2) AS cost_usd, bool_or(has_suspect) AS cost_incomplete,
    coalesce(max(last_lead) > max(spend_month), false) AS recovered
FROM leadless LEFT JOIN last_leads USING (engine, campaign, ad_group)
GROUP BY engine, campaign, ad_group, run
HAVING count(*) >= 3
