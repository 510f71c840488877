SELECT family, spend_key, spend_month,
    round(sum(cost_usd))::BIGINT AS sem_spend, round(sum(credited_leads))::BIGINT AS sem_leads
FROM spend_rows JOIN (SELECT DISTINCT family, spend_product FROM product_families) ON spend_product = product
WHERE all_leads AND NOT brand AND spend_month IS NOT NULL
    AND spend_key NOT IN (SELECT excluded_country FROM excluded_countries)
GROUP BY ALL
