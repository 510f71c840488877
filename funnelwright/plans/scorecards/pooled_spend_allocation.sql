WITH pots AS (
    SELECT market, spend_month AS report_month, source_name AS engine,
        (100 * coalesce(sum(cost_usd) FILTER (NOT suspect), 0))::HUGEINT AS cents, bool_or(suspect) AS cost_incomplete
    FROM spend_rows JOIN markets USING (spend_key)
    WHERE paid AND NOT brand AND all_leads AND spend_month IS NOT NULL
    GROUP BY ALL
),
people AS (
    SELECT market, created_month AS report_month, first_source AS engine, country,
        count(DISTINCT clean_email) AS leads, count(DISTINCT clean_email) FILTER (converted) AS conversions
    FROM lead_rows
    WHERE qualified AND paid_search AND NOT brand AND clean_email IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, coalesce(abs(cents) * leads // sum(leads) OVER pot, abs(cents)) AS rounded_down,
        abs(cents) * leads % sum(leads) OVER pot AS remainder
    FROM pots LEFT JOIN people USING (market, report_month, engine)
    WINDOW pot AS (PARTITION BY market, report_month, engine)
)
SELECT market, report_month, engine, country, coalesce(leads, 0) AS leads, coalesce(conversions, 0) AS conversions,
    (sign(cents) * (rounded_down + (
        row_number() OVER (pot ORDER BY remainder DESC, country) <= abs(cents) - sum(rounded_down) OVER pot
    )::INT))::DECIMAL(28, 0) * 0.01 AS allocated_usd,
    cost_incomplete
FROM shares
WINDOW pot AS (PARTITION BY market, report_month, engine)
