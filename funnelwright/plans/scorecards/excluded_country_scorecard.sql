WITH figures AS (
    SELECT scope, side, country AS market, metric, count(DISTINCT clean_email) AS figure
    FROM metric_leads JOIN scorecard_windows ON created_month BETWEEN first_month AND last_month
    GROUP BY ALL
    UNION ALL
    SELECT scope, side, spend_key, metric, round(sum(amount))::BIGINT
    FROM metric_spend JOIN scorecard_windows ON spend_month BETWEEN first_month AND last_month
    GROUP BY ALL
)
SELECT scope, market, metric, 'presales' AS owner, sort_order,
    coalesce(max(figure) FILTER (side = 'current'), 0) AS current_value,
    coalesce(max(figure) FILTER (side = 'prior'), 0) AS prior_value,
    100 * (current_value - prior_value) / nullif(prior_value, 0) AS yoy_pct,
    CASE WHEN yoy_pct >= 10 THEN 'up' WHEN yoy_pct <= -10 THEN 'down' ELSE 'flat' END AS trend
FROM (SELECT excluded_country AS market, * FROM excluded_countries, scorecard_windows, scorecard_metrics)
LEFT JOIN figures USING (scope, side, market, metric)
GROUP BY scope, market, metric, sort_order
