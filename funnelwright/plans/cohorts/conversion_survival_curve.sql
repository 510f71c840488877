WITH records AS (
    SELECT traffic_group, lag_days IS NOT NULL AND converted_date <= DATE '2026-08-14' AS converts,
        if(converts, lag_days, DATE '2026-08-14' - created_date)::INT AS observed_days
    FROM latest_leads
    WHERE qualified AND created_date <= DATE '2026-08-14'
),
steps AS (
    SELECT d.traffic_group, d.observed_days AS lag_days, count(*) AS at_risk,
        count(*) FILTER (r.converts AND r.observed_days = d.observed_days) AS conversions
    FROM (SELECT DISTINCT traffic_group, observed_days FROM records WHERE converts) d
    JOIN records r ON r.traffic_group IS NOT DISTINCT FROM d.traffic_group AND r.observed_days >= d.observed_days
    GROUP BY ALL
)
SELECT *, product(1 - conversions / at_risk) OVER (PARTITION BY traffic_group ORDER BY lag_days) AS still_open
FROM steps
