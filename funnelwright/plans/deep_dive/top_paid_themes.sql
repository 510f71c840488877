SELECT country_key, first_source AS engine, first_theme AS theme,
    count(DISTINCT email) AS leads, count(DISTINCT email) FILTER (converted) AS conversions,
    (row_number() OVER (PARTITION BY country_key ORDER BY leads DESC, engine, theme NULLS FIRST))::INT AS theme_rank
FROM lead_rows
WHERE qualified AND paid AND country IS NOT NULL AND year(created_date) BETWEEN 2024 AND 2026
GROUP BY country_key, first_source, first_theme
QUALIFY theme_rank <= 50
