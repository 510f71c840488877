WITH people AS (SELECT * FROM lead_rows WHERE qualified AND created_date IS NOT NULL AND clean_email IS NOT NULL)
SELECT sales_region, created_month, horizon_days, last_day(created_month) + horizon_days + 1 AS closes_on,
    count(DISTINCT clean_email) AS leads, count(DISTINCT clean_email) FILTER (lag_days <= horizon_days) AS conversions
FROM people, (VALUES (30), (60), (90)) horizons(horizon_days)
WHERE closes_on <= (SELECT max(loaded_at) FROM people)
GROUP BY ALL
