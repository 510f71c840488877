SELECT country_key, first_source AS engine, coalesce(product5, first_theme) AS theme_product,
    count(DISTINCT email) FILTER (period = '2024') AS leads_2024,
    count(DISTINCT email) FILTER (period = '2025') AS leads_2025,
    count(DISTINCT email) FILTER (period = 'H12026') AS leads_h12026,
    count(DISTINCT email) FILTER (converted AND period = '2024') AS conversions_2024,
    count(DISTINCT email) FILTER (converted AND period = '2025') AS conversions_2025,
    count(DISTINCT email) FILTER (converted AND period = 'H12026') AS conversions_h12026
FROM lead_rows LEFT JOIN theme_labels USING (first_theme)
WHERE qualified AND paid_search AND brand AND period IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
