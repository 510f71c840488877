WITH monthly AS (
    SELECT country_key, first_source AS engine, created_month,
        count(DISTINCT lead_id) AS records, count(DISTINCT lead_id) FILTER (converted) AS conversions
    FROM lead_rows
    WHERE qualified AND paid_search AND NOT brand AND period IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
),
candidates AS (
    SELECT country_key, engine, c.created_month AS change_month,
        (sum(m.records) FILTER (m.created_month < c.created_month))::BIGINT AS leads_before,
        (sum(m.records) FILTER (m.created_month >= c.created_month))::BIGINT AS leads_after,
        sum(m.conversions) FILTER (m.created_month < c.created_month) / leads_before AS rate_before,
        sum(m.conversions) FILTER (m.created_month >= c.created_month) / leads_after AS rate_after,
        pow(rate_after - rate_before, 2) * leads_before * leads_after / (leads_before + leads_after) AS score
    FROM monthly c JOIN monthly m USING (country_key, engine)
    GROUP BY country_key, engine, c.created_month
)
SELECT * EXCLUDE (score)
FROM (SELECT * FROM candidates QUALIFY max(score) OVER (PARTITION BY country_key, engine) - score <= 1e-9)
QUALIFY row_number() OVER (PARTITION BY country_key, engine ORDER BY change_month) = 1
