WITH channels AS (
    SELECT market, traffic_group,
        count(DISTINCT lead_id) FILTER (period = '2025') AS records_then,
        count(DISTINCT lead_id) FILTER (period = '2025' AND converted) AS won_then,
        count(DISTINCT lead_id) FILTER (period = 'H12026') AS records_now,
        count(DISTINCT lead_id) FILTER (period = 'H12026' AND converted) AS won_now
    FROM lead_rows
    WHERE qualified AND market IS NOT NULL AND month(created_date) <= 6 AND year(created_date) IN (2025, 2026)
    GROUP BY ALL
)
SELECT market, sum(records_then)::BIGINT AS prior_leads, sum(records_now)::BIGINT AS current_leads,
    sum(won_then) / prior_leads AS prior_rate, sum(won_now) / current_leads AS current_rate,
    sum(if(records_now = 0, won_then, records_then * won_now / records_now)) / prior_leads AS rate_at_prior_mix
FROM channels
GROUP BY market
HAVING prior_leads > 0 AND current_leads > 0
