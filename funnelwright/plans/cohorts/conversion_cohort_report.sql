WITH cells AS (
    SELECT metric, cohort_year, place,
        count(DISTINCT clean_email) AS people,
        count(DISTINCT clean_email) FILTER (lag_days <= horizon) AS won,
        CASE WHEN metric = 'Leads' THEN people::VARCHAR
            WHEN people = 0 THEN '—'
            ELSE printf('%d (%.1f%%)', won, won / people * 100) END AS cell
    FROM (
        SELECT *
        FROM (VALUES ('Leads', NULL), ('30d Convs', 30), ('60d Convs', 60), ('90d Convs', 90)) m(metric, horizon),
            (VALUES (2024), (2025), (2026)) y(cohort_year),
            unnest(['Vietnam', 'Singapore', 'Philippines', 'Indonesia', 'Malaysia', 'Thailand', 'Total']) p(place)
    )
    LEFT JOIN (SELECT * FROM lead_rows WHERE qualified AND sales_region = 'APAC' AND month(created_date) <= 7)
        ON year(created_date) = cohort_year AND place IN (country, 'Total')
    GROUP BY metric, cohort_year, place
)
SELECT metric, cohort_year,
    max(cell) FILTER (place = 'Vietnam') AS vietnam,
    max(cell) FILTER (place = 'Singapore') AS singapore,
    max(cell) FILTER (place = 'Philippines') AS philippines,
    max(cell) FILTER (place = 'Indonesia') AS indonesia,
    max(cell) FILTER (place = 'Malaysia') AS malaysia,
    max(cell) FILTER (place = 'Thailand') AS thailand,
    max(cell) FILTER (place = 'Total') AS apac_total
FROM cells
GROUP BY ALL
