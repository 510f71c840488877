WITH crm AS (
    SELECT market, period, first_source AS engine,
        count(DISTINCT email) AS people, count(DISTINCT email) FILTER (converted) AS won
    FROM lead_rows
    WHERE qualified AND paid_search AND NOT brand AND period IS NOT NULL AND market IS NOT NULL
    GROUP BY ALL
),
booked AS (
    SELECT market, period, source_name AS engine, round(sum(credited_leads))::BIGINT AS credited
    FROM spend_rows JOIN markets USING (spend_key)
    WHERE paid AND all_leads AND NOT brand AND period IS NOT NULL
    GROUP BY ALL
)
SELECT market, period, engine,
    coalesce(people, 0) AS crm_leads, coalesce(won, 0) AS conversions, coalesce(credited, 0) AS credited_leads,
    100 * conversions / nullif(credited_leads, 0) AS blended_pct,
    100 * conversions / nullif(crm_leads, 0) AS crm_pct
FROM crm FULL JOIN booked USING (market, period, engine)
