WITH monthly AS (
    SELECT spend_key, source_name AS engine, product, spend_month AS report_month, bool_or(suspect) AS suspect,
        round(sum(credited_leads))::BIGINT AS credited, round(sum(cost_usd))::BIGINT AS cost
    FROM spend_rows
    WHERE paid AND all_leads AND NOT brand AND spend_key IS NOT NULL AND product IS NOT NULL AND spend_month IS NOT NULL
    GROUP BY ALL
),
year_before AS (
    SELECT spend_key, engine, product, (report_month + INTERVAL 1 YEAR)::DATE AS report_month, credited AS credited_before
    FROM monthly
)
SELECT spend_key, engine, product, report_month,
    coalesce(credited, 0) AS leads,
    if(suspect, NULL, coalesce(cost, 0)) AS spend_usd,
    coalesce(credited_before, 0) AS prior_leads,
    100 * (leads - prior_leads) / nullif(prior_leads, 0) AS yoy_pct,
    CASE WHEN yoy_pct >= 10 THEN 'up' WHEN yoy_pct <= -10 THEN 'down' ELSE 'flat' END AS trend
FROM (SELECT DISTINCT spend_key, engine, product, period_month AS report_month FROM monthly, period_months)
LEFT JOIN monthly USING (spend_key, engine, product, report_month)
LEFT JOIN year_before USING (spend_key, engine, product, report_month)
