WITH labelled AS (
    SELECT l.*, coalesce(c.family, 'OTHER') AS code_family, coalesce(t.family, 'OTHER') AS theme_family
    FROM lead_rows l
    LEFT JOIN theme_labels t USING (first_theme)
    LEFT JOIN product_families c ON c.product_code = lower(l.product)
    WHERE qualified AND market IS NOT NULL AND period IS NOT NULL
)
SELECT market, period, code_family, theme_family,
    count(DISTINCT email) AS leads, count(DISTINCT email) FILTER (converted) AS conversions,
    code_family = theme_family AS agrees
FROM labelled
GROUP BY ALL
