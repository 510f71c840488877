WITH figures AS (
    SELECT market, created_month AS report_month, 'qualified_leads' AS metric, count(DISTINCT clean_email) AS figure
    FROM lead_rows
    WHERE qualified
    GROUP BY ALL
    UNION ALL
    SELECT market, spend_month, 'sem_spend', round(sum(cost_usd))::BIGINT
    FROM spend_rows JOIN markets USING (spend_key)
    WHERE paid AND NOT brand AND NOT suspect
    GROUP BY ALL
),
cells AS (
    SELECT market, report_month, metric, coalesce(now.figure, 0) AS current_value, coalesce(past.figure, 0) AS prior_value,
        (current_value - prior_value) / nullif(prior_value, 0) * 100 AS change
    FROM (SELECT * FROM markets, calendar, (VALUES ('qualified_leads'), ('sem_spend')) m(metric))
    LEFT JOIN figures now USING (market, report_month, metric)
    LEFT JOIN (SELECT * REPLACE ((report_month + INTERVAL 1 YEAR)::DATE AS report_month) FROM figures) past
        USING (market, report_month, metric)
    WHERE year(report_month) >= 2025
)
SELECT * EXCLUDE (change),
    if(current_value = 0, '—', concat(if(metric = 'sem_spend', '$', ''), format('{:,}', current_value),
        ' (' || if(change < 0, '-', '+') || round_even(abs(change), 0)::BIGINT || '%)')) AS cell_text
FROM cells
