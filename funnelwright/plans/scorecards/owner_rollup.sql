WITH owned AS (
    SELECT * FROM lead_rows JOIN markets USING (market) WHERE qualified AND period IS NOT NULL
),
counts AS (
    SELECT period, ['market', 'owner', NULL, 'all'][grouping(owner, market) + 1] AS grain, owner, market,
        count(DISTINCT clean_email) AS leads, count(DISTINCT clean_email) FILTER (converted) AS conversions
    FROM owned
    GROUP BY period, ROLLUP (owner, market)
)
SELECT c.*, sum(m.leads)::BIGINT AS added_leads, sum(m.conversions)::BIGINT AS added_conversions
FROM counts c
JOIN counts m ON m.grain = 'market' AND m.period = c.period
    AND m.owner = coalesce(c.owner, m.owner) AND m.market = coalesce(c.market, m.market)
GROUP BY ALL
