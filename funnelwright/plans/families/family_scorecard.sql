WITH figures AS (
    SELECT family, market, metric, created_month AS first_month, count(DISTINCT clean_email) AS figure
    FROM metric_leads JOIN product_families ON product_code = lower(product)
    GROUP BY ALL
    UNION ALL
    SELECT family, market, metric, spend_month, round(sum(if(metric = 'sem_spend', cost_usd, credited_leads)))::BIGINT
    FROM spend_rows JOIN markets USING (spend_key)
    JOIN (SELECT DISTINCT family, spend_product FROM product_families) ON spend_product = product
    JOIN scorecard_metrics ON metric IN ('sem_spend', 'sem_leads')
    WHERE all_leads AND NOT brand
    GROUP BY ALL
)
SELECT family, market, metric, owner, sort_order,
    coalesce(max(figure) FILTER (side = 'current'), 0) AS current_value,
    coalesce(max(figure) FILTER (side = 'prior'), 0) AS prior_value,
    100 * (current_value - prior_value) / nullif(prior_value, 0) AS yoy_pct,
    CASE WHEN yoy_pct >= 10 THEN 'up' WHEN yoy_pct <= -10 THEN 'down' ELSE 'flat' END AS trend
FROM (SELECT * FROM markets, scorecard_windows, scorecard_metrics, (SELECT DISTINCT family FROM product_families))
LEFT JOIN figures USING (family, market, metric, first_month)
WHERE scope = 'month'
GROUP BY family, market, metric, owner, sort_order
