SELECT scope, market, metric, owner, sort_order,
    coalesce(max(figure) FILTER (side = 'current'), 0) AS current_value,
    coalesce(max(figure) FILTER (side = 'prior'), 0) AS prior_value,
    100 * (current_value - prior_value) / nullif(prior_value, 0) AS yoy_pct,
    CASE WHEN yoy_pct >= 10 THEN 'up' WHEN yoy_pct <= -10 THEN 'down' ELSE 'flat' END AS trend
FROM (SELECT * FROM markets, scorecard_windows, scorecard_metrics)
LEFT JOIN scorecard_values USING (scope, side, market, metric)
GROUP BY scope, market, metric, owner, sort_order
