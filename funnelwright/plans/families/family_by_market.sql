SELECT created_month, market, family,
    count(DISTINCT email) AS leads, count(DISTINCT email) FILTER (converted) AS conversions
FROM lead_rows JOIN theme_labels USING (first_theme)
WHERE qualified AND created_month IS NOT NULL AND market IS NOT NULL AND family IS NOT NULL
GROUP BY ALL
