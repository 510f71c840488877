WITH spans AS (
    SELECT year(period_month) || '-Q' || quarter(period_month) AS span_name, period_month AS span_month FROM period_months
    UNION ALL SELECT 'trailing_year', report_month FROM calendar WHERE report_month >= DATE '2025-08-01'
    UNION ALL SELECT 'julys', report_month FROM calendar WHERE month(report_month) = 7 AND year(report_month) >= 2024
),
figures AS (
    SELECT span_name, market, metric, count(DISTINCT clean_email) AS figure
    FROM metric_leads JOIN spans ON span_month = created_month
    GROUP BY ALL
    UNION ALL
    SELECT span_name, market, metric, round(sum(amount))::BIGINT
    FROM metric_spend JOIN markets USING (spend_key) JOIN spans ON span_month = spend_month
    GROUP BY ALL
)
SELECT span_name, market,
    coalesce(max(figure) FILTER (metric = 'qualified_leads'), 0) AS qualified_leads,
    coalesce(max(figure) FILTER (metric = 'qualified_conversions'), 0) AS qualified_conversions,
    coalesce(max(figure) FILTER (metric = 'valid_leads'), 0) AS valid_leads,
    coalesce(max(figure) FILTER (metric = 'valid_conversions'), 0) AS valid_conversions,
    coalesce(max(figure) FILTER (metric = 'sem_spend'), 0) AS sem_spend,
    coalesce(max(figure) FILTER (metric = 'sem_leads'), 0) AS sem_leads,
    coalesce(max(figure) FILTER (metric = 'sem_conversions'), 0) AS sem_conversions
FROM (SELECT DISTINCT span_name, market FROM spans, markets)
LEFT JOIN figures USING (span_name, market)
GROUP BY ALL
