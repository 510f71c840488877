SELECT spend_key, spend_month,
    coalesce(round(sum(cost_usd) FILTER (NOT suspect)), 0)::BIGINT AS sem_spend,
    coalesce(round(sum(credited_leads) FILTER (all_leads)), 0)::BIGINT AS sem_leads
FROM spend_rows
WHERE paid AND NOT brand AND spend_month IS NOT NULL
GROUP BY ALL
