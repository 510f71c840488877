WITH listed(setting, entry, is_orphan, matches) AS (
    SELECT 'country', country, market NOT IN (SELECT market FROM markets),
        (SELECT count(*) FROM leads l WHERE l.country = c.country)
    FROM country_market c
    UNION ALL
    SELECT 'spend_key', spend_key, false, (SELECT count(*) FROM spend s WHERE s.spend_key = m.spend_key)
    FROM markets m
    UNION ALL
    SELECT 'product_code', product_code, false, (SELECT count(*) FROM leads WHERE lower(product) = product_code)
    FROM product_families
    UNION ALL
    SELECT 'spend_product', spend_product, false, (SELECT count(*) FROM spend WHERE product = spend_product)
    FROM product_families
)
SELECT setting, entry, count(*) AS listings, max(matches) AS fact_rows,
    CASE WHEN listings > 1 THEN 'listed_twice'
        WHEN bool_or(is_orphan) THEN 'unknown_market'
        WHEN fact_rows = 0 THEN 'unused'
        ELSE 'sound' END AS finding
FROM listed
WHERE entry IS NOT NULL
GROUP BY setting, entry
