WITH memberships AS (
    SELECT market, side, clean_email, dimension, segment, bool_or(converted) AS converted
    FROM (
        SELECT market, side, clean_email, converted,
            unnest(['country', 'first_source', 'traffic_group', 'product']) AS dimension,
            unnest([country, first_source, traffic_group, lower(product)]) AS segment
        FROM lead_rows JOIN scorecard_windows ON scope = 'ytd' AND created_month BETWEEN first_month AND last_month
        WHERE qualified AND market IS NOT NULL AND clean_email IS NOT NULL
    )
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 / count(*) OVER person AS lead_share, if(converted, 1 / sum(converted::INT) OVER person, 0) AS won_share
    FROM memberships
    WINDOW person AS (PARTITION BY market, side, clean_email, dimension)
),
bases AS (
    SELECT market, count(DISTINCT clean_email) AS people, count(DISTINCT clean_email) FILTER (converted) AS buyers
    FROM memberships
    WHERE side = 'prior'
    GROUP BY market
)
SELECT market, dimension, segment,
    coalesce(sum(lead_share) FILTER (side = 'prior'), 0) AS prior_leads,
    coalesce(sum(lead_share) FILTER (side = 'current'), 0) AS current_leads,
    coalesce(sum(won_share) FILTER (side = 'prior'), 0) AS prior_conversions,
    coalesce(sum(won_share) FILTER (side = 'current'), 0) AS current_conversions,
    100 * (current_leads - prior_leads) / people AS lead_points,
    100 * (current_conversions - prior_conversions) / nullif(buyers, 0) AS conversion_points
FROM shares LEFT JOIN bases USING (market)
GROUP BY market, dimension, segment, people, buyers
