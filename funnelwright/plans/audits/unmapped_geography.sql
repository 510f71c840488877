WITH losses AS (
    SELECT 'leads' AS origin, country AS place, count(*) AS row_count, count(DISTINCT clean_email) AS leads,
        NULL::DECIMAL(28, 2) AS cost_usd
    FROM lead_rows
    WHERE qualified AND market IS NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'spend', spend_key, count(*), NULL, sum(cost_usd)::DECIMAL(28, 2)
    FROM spend_rows ANTI JOIN markets USING (spend_key)
    WHERE paid
    GROUP BY ALL
),
configured AS (
    SELECT 'leads' AS origin, country AS place, market FROM country_market
    UNION ALL
    SELECT 'spend', spend_key, market FROM markets
)
SELECT l.*, min(c.market) AS likely_market
FROM losses l
LEFT JOIN configured c ON c.origin = l.origin
    AND lower(regexp_replace(c.place, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        = lower(regexp_replace(l.place, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
WHERE l.place IS NULL OR l.place NOT IN (SELECT excluded_country FROM excluded_countries)
GROUP BY ALL
