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
),
cells AS (
    SELECT family, market, owner, sort_order, metric,
        coalesce(max(figure) FILTER (side = 'current'), 0) AS current_value,
        nullif(max(figure) FILTER (side = 'prior'), 0) AS prior_value,
        (current_value - prior_value) / prior_value * 100 AS change,
        if(current_value = 0, '—', concat(if(metric = 'sem_spend', '$', ''), format('{:,}', current_value),
            ' (' || if(change < 0, '-', '+') || round_even(abs(change), 0)::BIGINT || '%)')) AS cell_text
    FROM (SELECT * FROM markets, scorecard_windows, scorecard_metrics, (SELECT DISTINCT family FROM product_families))
    LEFT JOIN figures USING (family, market, metric, first_month)
    WHERE scope = 'month'
    GROUP BY family, market, metric, owner, sort_order
)
SELECT family, market, owner, sort_order,
    max(cell_text) FILTER (metric = 'qualified_leads') AS qualified_leads,
    max(cell_text) FILTER (metric = 'qualified_conversions') AS qualified_conversions,
    max(cell_text) FILTER (metric = 'valid_leads') AS valid_leads,
    max(cell_text) FILTER (metric = 'valid_conversions') AS valid_conversions,
    max(cell_text) FILTER (metric = 'sem_spend') AS sem_spend,
    max(cell_text) FILTER (metric = 'sem_leads') AS sem_leads,
    max(cell_text) FILTER (metric = 'sem_conversions') AS sem_conversions
FROM cells
GROUP BY ALL
