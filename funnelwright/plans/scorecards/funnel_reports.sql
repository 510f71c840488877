SELECT report, created_month AS report_month, market,
    count(DISTINCT clean_email) AS leads, count(DISTINCT clean_email) FILTER (converted) AS conversions
FROM (
    SELECT 'qualified' AS report, * FROM lead_rows WHERE qualified
    UNION ALL
    SELECT 'valid', * FROM lead_rows WHERE is_valid
)
WHERE market IS NOT NULL AND created_month IS NOT NULL
GROUP BY ALL
