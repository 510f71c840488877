SELECT market, created_month,
    count(DISTINCT clean_email) AS leads, count(DISTINCT clean_email) FILTER (converted) AS conversions,
    max(max(loaded_at)) OVER (PARTITION BY created_month) >= TIMESTAMP '2026-08-01' AS refreshed
FROM lead_rows
WHERE qualified AND market IS NOT NULL AND created_month IS NOT NULL
GROUP BY market, created_month
