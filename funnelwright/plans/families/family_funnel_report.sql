WITH detail AS (
    SELECT family, sub_family, false AS is_total,
        count(DISTINCT email) AS leads, count(DISTINCT email) FILTER (converted) AS conversions
    FROM lead_rows JOIN theme_labels USING (first_theme)
    WHERE qualified AND created_month = DATE '2026-07-01' AND family IS NOT NULL
        AND country NOT IN (SELECT excluded_country FROM excluded_countries)
    GROUP BY ALL
)
SELECT *, 100 * conversions / nullif(leads, 0) AS conversion_pct
FROM (
    SELECT * FROM detail
    UNION ALL
    SELECT family, 'TOTAL', true, sum(leads)::BIGINT, sum(conversions)::BIGINT FROM detail GROUP BY family
)
