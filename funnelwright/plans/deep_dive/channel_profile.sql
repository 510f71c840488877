SELECT country_key, first_source, count(DISTINCT email) AS leads,
    (row_number() OVER (PARTITION BY country_key ORDER BY leads DESC, first_source NULLS FIRST))::INT AS channel_rank
FROM lead_rows
WHERE qualified AND country IS NOT NULL AND year(created_date) BETWEEN 2024 AND 2026
GROUP BY country_key, first_source
