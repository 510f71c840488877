WITH totals AS (
    SELECT market, spend_month, source_name AS engine, coalesce(sum(credited_leads), 0)::DECIMAL(28, 6) AS credited_leads,
        coalesce(sum(cost_usd) FILTER (NOT suspect), 0)::DECIMAL(28, 2) AS cost_usd, count(*) FILTER (suspect) AS suspect_rows
    FROM spend_rows JOIN markets USING (spend_key)
    WHERE paid AND NOT brand AND all_leads AND spend_month IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(suspect_rows > 0, NULL, cost_usd::DOUBLE / nullif(credited_leads, 0)) AS cpl_usd FROM totals
