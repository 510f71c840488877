WITH taken AS (
    SELECT * FROM lead_rows
    WHERE qualified AND sales_region IS NOT NULL AND month(created_date) <= 7 AND year(created_date) BETWEEN 2024 AND 2026
),
entries AS (
    SELECT false AS is_total, * FROM taken WHERE country IS NOT NULL
    UNION ALL
    SELECT true, * REPLACE (NULL AS country) FROM taken
)
SELECT sales_region, country, is_total, cohort_year,
    count(DISTINCT clean_email) FILTER (year(created_date) = cohort_year) AS leads,
    count(DISTINCT clean_email) FILTER (year(created_date) = cohort_year AND lag_days <= 30) AS conversions_30d,
    count(DISTINCT clean_email) FILTER (year(created_date) = cohort_year AND lag_days <= 60) AS conversions_60d,
    count(DISTINCT clean_email) FILTER (year(created_date) = cohort_year AND lag_days <= 90) AS conversions_90d
FROM entries, (VALUES (2024), (2025), (2026)) y(cohort_year)
GROUP BY ALL
