WITH uses AS (
    SELECT first_theme AS theme, email FROM lead_rows WHERE qualified AND paid AND NOT brand
    UNION ALL BY NAME
    SELECT theme, cost_usd, true AS is_spend FROM spend_rows WHERE paid AND NOT brand
)
SELECT theme, count(DISTINCT email) AS leads, count(is_spend) AS spend_rows,
    coalesce(sum(cost_usd), 0)::DECIMAL(28, 2) AS cost_usd,
    (
        SELECT min(brand_theme) FROM brand_themes
        WHERE lower(brand_theme) = lower(regexp_replace(theme, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    ) AS listed_as
FROM uses
WHERE contains(lower(theme), 'brand')
GROUP BY theme
