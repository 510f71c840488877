WITH present AS (
    SELECT product, date_trunc('quarter', quarter_start)::DATE AS report_quarter, normal_term,
        coalesce(sum(ad_clicks), 0) AS clicks
    FROM term_rows JOIN mapped_products USING (ad_group_id)
    WHERE normal_term <> ''
    GROUP BY ALL
)
SELECT product, report_quarter,
    count(*) FILTER (past.clicks IS NULL) AS gained_terms,
    count(now.clicks + past.clicks) AS kept_terms,
    count(*) FILTER (now.clicks IS NULL) AS lost_terms,
    coalesce(sum(now.clicks) FILTER (past.clicks IS NULL), 0)::BIGINT AS gained_clicks,
    coalesce(sum(past.clicks) FILTER (now.clicks IS NULL), 0)::BIGINT AS lost_clicks
FROM present now
FULL JOIN (SELECT * REPLACE ((report_quarter + INTERVAL 3 MONTH)::DATE AS report_quarter) FROM present) past
    USING (product, report_quarter, normal_term)
WHERE report_quarter <= (SELECT max(report_quarter) FROM present)
GROUP BY ALL
