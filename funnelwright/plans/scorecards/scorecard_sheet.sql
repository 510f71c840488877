WITH cells AS (
    SELECT scope, sort_order, market, owner, metric,
        coalesce(max(figure) FILTER (side = 'current'), 0) AS current_value,
        nullif(max(figure) FILTER (side = 'prior'), 0) AS prior_value,
        (current_value - prior_value) / prior_value * 100 AS change,
        if(current_value = 0, '—', concat(if(metric = 'sem_spend', '$', ''), format('{:,}', current_value),
            ' (' || if(change < 0, '-', '+') || round_even(abs(change), 0)::BIGINT || '%)')) AS cell_text
    FROM (SELECT * FROM markets, scorecard_windows, scorecard_metrics)
    LEFT JOIN scorecard_values USING (scope, side, market, metric)
    GROUP BY scope, market, metric, owner, sort_order
)
SELECT scope, sort_order, market, owner,
    max(cell_text) FILTER (metric = 'qualified_leads') AS qualified_leads,
    max(cell_text) FILTER (metric = 'qualified_conversions') AS qualified_conversions,
    max(cell_text) FILTER (metric = 'valid_leads') AS valid_leads,
    max(cell_text) FILTER (metric = 'valid_conversions') AS valid_conversions,
    max(cell_text) FILTER (metric = 'sem_spend') AS sem_spend,
    max(cell_text) FILTER (metric = 'sem_leads') AS sem_leads,
    max(cell_text) FILTER (metric = 'sem_conversions') AS sem_conversions
FROM cells
GROUP BY ALL
