WITH identified AS (
    SELECT *, unnest(['lead_id', 'email', 'clean_email', 'normal_email']) AS counted_by,
        unnest([lead_id::VARCHAR, email, clean_email, normal_email]) AS person
    FROM lead_rows
    WHERE qualified AND market IS NOT NULL AND period IS NOT NULL
)
SELECT market, period, counted_by, count(DISTINCT person) AS leads, count(DISTINCT person) FILTER (converted) AS conversions,
    count(*) - count(person) AS unidentified_rows
FROM identified
GROUP BY ALL
