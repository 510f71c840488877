SELECT spend_key, source_name AS engine, spend_month, product,
    round(sum(credited_leads))::BIGINT AS leads, round(sum(cost_usd))::BIGINT AS spend_usd
FROM spend_rows
WHERE paid AND all_leads AND NOT brand AND period IS NOT NULL
GROUP BY ALL
