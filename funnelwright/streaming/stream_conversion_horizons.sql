SELECT sales_region, created_month, count(*) AS leads, count(*) FILTER (shortest <= 30) AS conversions_30d,
    count(*) FILTER (shortest <= 60) AS conversions_60d, count(*) FILTER (shortest <= 90) AS conversions_90d,
    avg(shortest) AS mean_lag_days
FROM (
    SELECT sales_region, created_month, clean_email, min(lag_days) AS shortest
    FROM lead_rows
    WHERE qualified AND created_date IS NOT NULL AND clean_email IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
