WITH keywords AS (
    SELECT product, period,
        lower(regexp_replace(keyword_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS keyword_text,
        coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS cost_inr
    FROM keyword_stats
    JOIN period_months ON period_month = date_trunc('month', stat_date)
    LEFT JOIN mapped_products USING (ad_group_id)
    GROUP BY ALL
)
SELECT *, cost_inr::DOUBLE / nullif(ad_clicks, 0) AS cpc_inr,
    cost_inr::DOUBLE / nullif(sum(cost_inr) OVER (PARTITION BY product, period), 0) AS cost_share,
    (row_number() OVER (PARTITION BY product, period ORDER BY cost_inr DESC, keyword_text))::INT AS keyword_rank
FROM keywords
WHERE keyword_text <> ''
QUALIFY keyword_rank <= 50
