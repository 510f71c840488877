WITH staged AS (
    SELECT *, (stage < 1 OR junk = 'false') AND (stage < 2 OR product_line = 'AD_GROUP')
        AND (stage < 3 OR user_type IN ('new', 'adcs', 'mecs', 'inactive customer', 'inactive lead'))
        AND (stage < 4 OR email_status = 'Non Junk Email') AS kept
    FROM lead_rows, (VALUES (0), (1), (2), (3), (4)) s(stage)
    WHERE period IS NOT NULL
),
counts AS (
    SELECT sales_region, period, stage, count(DISTINCT lead_id) FILTER (kept) AS records,
        count(DISTINCT email) FILTER (kept) AS leads, count(DISTINCT email) FILTER (kept AND converted) AS conversions
    FROM staged
    GROUP BY ALL
)
SELECT *, lag(leads, 1, leads) OVER (PARTITION BY sales_region, period ORDER BY stage) - leads AS leads_lost FROM counts
