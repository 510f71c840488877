WITH own(country, locale) AS (
    VALUES ('Italy', 'it'), ('Saudi Arabia', 'sa'), ('Germany', 'de'), ('France', 'fr'), ('Brazil', 'br')
),
counts AS (
    SELECT own.country, url_path,
        if(starts_with(lower(landing_url) || '/', '/' || locale || '/'), 'Local /' || locale || '/', 'Global') AS page_type,
        count(DISTINCT lead_id) FILTER (period = '2024') AS leads_2024,
        count(DISTINCT lead_id) FILTER (period = '2025') AS leads_2025,
        count(DISTINCT lead_id) FILTER (period = 'H12026') AS leads_h12026,
        count(DISTINCT lead_id) FILTER (converted AND period = '2024') AS conversions_2024,
        count(DISTINCT lead_id) FILTER (converted AND period = '2025') AS conversions_2025,
        count(DISTINCT lead_id) FILTER (converted AND period = 'H12026') AS conversions_h12026
    FROM lead_rows JOIN own ON lower(own.country) = country_key
    WHERE qualified AND landing_url IS NOT NULL AND first_source IN ('google / organic', 'bing / organic')
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY country ORDER BY leads_2025 DESC, url_path NULLS FIRST, page_type))::INT AS page_rank
FROM counts
WHERE leads_2024 + leads_2025 + leads_h12026 >= 5
QUALIFY page_rank <= 40
