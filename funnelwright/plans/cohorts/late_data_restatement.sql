WITH seen AS (
    SELECT *, loaded_at < created_month + INTERVAL 1 MONTH + to_days(days_after) AS known
    FROM lead_rows, (VALUES (0), (30), (60), (90)) d(days_after)
    WHERE qualified AND market IS NOT NULL AND created_month IS NOT NULL
)
SELECT market, created_month, days_after,
    count(DISTINCT clean_email) FILTER (known) AS known_leads,
    count(DISTINCT clean_email) FILTER (known AND converted) AS known_conversions,
    count(DISTINCT clean_email) AS final_leads,
    count(DISTINCT clean_email) FILTER (converted) AS final_conversions,
    100 * known_conversions / nullif(final_conversions, 0) AS known_pct
FROM seen
GROUP BY market, created_month, days_after
