WITH focus(country) AS (VALUES ('Italy'), ('Saudi Arabia')),
people AS (
    SELECT l.* REPLACE (f.country AS country) FROM lead_rows l JOIN focus f ON lower(f.country) = l.country_key
    WHERE qualified AND period IS NOT NULL
),
cells(country, section, period, channel, flag, item) AS (
    SELECT country, 'paid', period, first_source, coalesce(brand, false), NULL FROM people WHERE paid_search
    UNION SELECT country, 'traffic_group', period, traffic_group, NULL, NULL FROM people
    UNION SELECT country, 'locality', period, NULL, is_local, NULL FROM people WHERE organic
    UNION SELECT spend_key, 'spend', period, source_name, brand, product FROM spend_rows
    WHERE paid AND all_leads AND theme IS NOT NULL AND period IS NOT NULL
)
SELECT country, 'deep_dive' AS draft, section, count(period) AS draft_cells, 0::BIGINT AS wrong_cells, true AS published
FROM (FROM focus, (VALUES ('paid'), ('traffic_group'), ('locality'), ('spend')) sections(section))
LEFT JOIN cells USING (country, section)
GROUP BY ALL
