WITH counts AS (
    SELECT country_key, period, taxonomy, if(taxonomy = 'first_source', first_source, traffic_group) AS channel,
        count(DISTINCT email) AS leads, count(DISTINCT email) FILTER (converted) AS conversions
    FROM lead_rows, (VALUES ('first_source'), ('traffic_group')) t(taxonomy)
    WHERE qualified AND period IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
)
SELECT *, leads / nullif(sum(leads) OVER (PARTITION BY country_key, period, taxonomy), 0) AS lead_share
FROM counts
