WITH pages AS (
    SELECT *,
        nullif(regexp_extract(lower(landing_url), '^/(br|fr|de|latam|es|au|za|it|nl|jp|in|uk|sa)(/|$)', 1), '') AS page_locale
    FROM lead_rows
    WHERE qualified AND organic AND period IS NOT NULL AND country IS NOT NULL
)
SELECT country_key, period, page_locale, if(page_locale IS NULL, 'Global (EN)', 'Local (any country page)') AS page_type,
    count(DISTINCT email) AS leads, count(DISTINCT email) FILTER (converted) AS conversions
FROM pages
GROUP BY ALL
