WITH people AS (
    SELECT market, report_month,
        count(DISTINCT clean_email) FILTER (created_month = report_month) AS in_month,
        count(DISTINCT clean_email) FILTER (created_month = report_month AND converted) AS won_in_month,
        count(DISTINCT clean_email) AS in_year,
        count(DISTINCT clean_email) FILTER (converted) AS won_in_year
    FROM lead_rows JOIN calendar ON year(created_month) = year(report_month) AND created_month <= report_month
    WHERE qualified
    GROUP BY ALL
),
costs AS (
    SELECT market, report_month, round(sum(cost_usd))::BIGINT AS cost
    FROM spend_rows JOIN markets USING (spend_key)
    JOIN calendar ON year(spend_month) = year(report_month) AND spend_month <= report_month
    WHERE paid AND NOT brand AND NOT suspect
    GROUP BY ALL
)
SELECT market, report_month,
    coalesce(now.in_month, 0) AS leads, coalesce(now.won_in_month, 0) AS conversions,
    coalesce(now.in_year, 0) AS ytd_leads, coalesce(now.won_in_year, 0) AS ytd_conversions,
    coalesce(cost, 0) AS ytd_spend_usd,
    coalesce(past.in_month, 0) AS prior_leads, coalesce(past.in_year, 0) AS prior_ytd_leads,
    100 * (ytd_leads - prior_ytd_leads) / nullif(prior_ytd_leads, 0) AS ytd_yoy_pct
FROM (SELECT market, report_month FROM markets, calendar WHERE year(report_month) >= 2024)
LEFT JOIN people now USING (market, report_month)
LEFT JOIN (SELECT * REPLACE ((report_month + INTERVAL 1 YEAR)::DATE AS report_month) FROM people) past
    USING (market, report_month)
LEFT JOIN costs USING (market, report_month)
