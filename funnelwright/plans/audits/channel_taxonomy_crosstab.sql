WITH cells AS (
    SELECT period, first_source, traffic_group,
        count(DISTINCT email) AS leads, count(DISTINCT email) FILTER (converted) AS conversions
    FROM lead_rows
    WHERE qualified AND period IS NOT NULL
    GROUP BY ALL
)
SELECT *, leads / nullif(sum(leads) OVER (PARTITION BY period, first_source), 0) AS source_share,
    row_number() OVER (PARTITION BY period, first_source ORDER BY leads DESC, traffic_group NULLS FIRST) = 1 AS is_main
FROM cells
