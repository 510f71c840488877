WITH spans AS (
    SELECT year(period_month) || '-Q' || quarter(period_month) AS span_name, period_month AS span_month FROM period_months
    UNION ALL SELECT 'trailing_year', report_month FROM calendar WHERE report_month >= DATE '2025-08-01'
    UNION ALL SELECT 'julys', report_month FROM calendar WHERE month(report_month) = 7 AND year(report_month) >= 2024
),
scopes(label, market) AS (SELECT market, market FROM markets UNION ALL SELECT 'All markets', NULL),
figures AS (
    SELECT span_name, label, metric, count(DISTINCT clean_email) AS figure
    FROM metric_leads l JOIN spans ON span_month = created_month JOIN scopes s ON coalesce(s.market, l.market) = l.market
    GROUP BY ALL
    UNION ALL
    SELECT span_name, label, metric, round(sum(amount))::BIGINT
    FROM metric_spend JOIN markets m USING (spend_key) JOIN spans ON span_month = spend_month
    JOIN scopes s ON coalesce(s.market, m.market) = m.market
    GROUP BY ALL
)
SELECT span_name, label AS market,
    coalesce(max(figure) FILTER (metric = 'qualified_leads'), 0) AS qualified_leads,
    coalesce(max(figure) FILTER (metric = 'qualified_conversions'), 0) AS qualified_conversions,
    coalesce(max(figure) FILTER (metric = 'valid_leads'), 0) AS valid_leads,
    coalesce(max(figure) FILTER (metric = 'valid_conversions'), 0) AS valid_conversions,
    coalesce(max(figure) FILTER (metric = 'sem_spend'), 0) AS sem_spend,
    coalesce(max(figure) FILTER (metric = 'sem_leads'), 0) AS sem_leads,
    coalesce(max(figure) FILTER (metric = 'sem_conversions'), 0) AS sem_conversions
FROM (SELECT DISTINCT span_name, label FROM spans, scopes)
LEFT JOIN figures USING (span_name, label)
GROUP BY ALL
