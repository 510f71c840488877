WITH won AS (
    SELECT * FROM lead_rows WHERE qualified AND converted AND market IS NOT NULL AND clean_email IS NOT NULL
)
SELECT market, report_month, count(created) AS by_created, count(closed) AS by_closed, count(created + closed) AS in_both
FROM (SELECT DISTINCT market, clean_email, created_month AS report_month, 1 AS created FROM won)
FULL JOIN (SELECT DISTINCT market, clean_email, date_trunc('month', converted_date)::DATE AS report_month, 1 AS closed FROM won)
    USING (market, clean_email, report_month)
WHERE report_month IS NOT NULL
GROUP BY ALL
