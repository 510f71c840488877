WITH people AS (
    SELECT scope, market, metric, bool_or(side = 'current') AS is_current, bool_or(side = 'prior') AS is_prior
    FROM metric_leads JOIN scorecard_windows ON created_month BETWEEN first_month AND last_month
    WHERE clean_email IS NOT NULL
    GROUP BY scope, market, metric, clean_email
),
counts AS (
    SELECT scope, market, metric, count(*) FILTER (is_current) AS current_value, count(*) FILTER (is_prior) AS prior_value,
        count(*) FILTER (is_current AND is_prior) AS shared_people,
        current_value - shared_people AS gained, prior_value - shared_people AS lost
    FROM (SELECT DISTINCT scope, market, metric FROM scorecard_windows, markets, scorecard_metrics)
    LEFT JOIN people USING (scope, market, metric)
    WHERE metric NOT IN ('sem_spend', 'sem_leads')
    GROUP BY scope, market, metric
),
poisson AS (
    SELECT mean, drawn, if(mean = 0, (drawn = 0)::DOUBLE, exp(drawn * ln(greatest(mean, 1)) - mean - lgamma(drawn + 1))) AS chance
    FROM (
        SELECT mean, unnest(range(greatest(0, mean - 9 * sqrt(mean))::BIGINT, (mean + 9 * sqrt(mean))::BIGINT + 12)) AS drawn
        FROM (SELECT gained AS mean FROM counts UNION SELECT lost FROM counts)
    )
),
changes AS (
    SELECT gained, lost, up.drawn - down.drawn AS change,
        sum(sum(up.chance * down.chance)) OVER (PARTITION BY gained, lost ORDER BY change) AS at_most
    FROM (SELECT DISTINCT gained, lost FROM counts) JOIN poisson up ON up.mean = gained JOIN poisson down ON down.mean = lost
    GROUP BY gained, lost, change
)
SELECT scope, market, metric, current_value, prior_value, shared_people,
    (min(change) FILTER (at_most >= 0.025))::DOUBLE AS change_low, (min(change) FILTER (at_most >= 0.975))::DOUBLE AS change_high,
    CASE WHEN change_low > 0 THEN 'up' WHEN change_high < 0 THEN 'down' ELSE 'unclear' END AS verdict
FROM counts JOIN changes USING (gained, lost)
GROUP BY scope, market, metric, current_value, prior_value, shared_people
