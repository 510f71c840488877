SELECT sales_region, created_month, horizon_days,
    count(DISTINCT clean_email) AS leads,
    count(DISTINCT clean_email) FILTER (created_date + horizon_days <= DATE '2026-08-14') AS mature_leads,
    count(DISTINCT clean_email) FILTER (created_date + horizon_days <= DATE '2026-08-14' AND lag_days <= horizon_days)
        AS mature_conversions,
    100 * mature_conversions / nullif(mature_leads, 0) AS mature_pct,
    max(created_date) + horizon_days AS complete_on,
    complete_on <= DATE '2026-08-14' AS is_complete
FROM lead_rows, (VALUES (30), (60), (90)) h(horizon_days)
WHERE qualified AND clean_email IS NOT NULL AND created_date <= DATE '2026-08-14'
GROUP BY sales_region, created_month, horizon_days
