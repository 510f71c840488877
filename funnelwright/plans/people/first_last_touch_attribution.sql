WITH numbered AS (
    SELECT email, first_source, converted, row_number() OVER (PARTITION BY email ORDER BY created_date, lead_id) AS step
    FROM latest_leads
    WHERE qualified AND created_date IS NOT NULL AND email <> ''
),
journeys AS (
    SELECT *, min(step) FILTER (converted) OVER (PARTITION BY email) AS last_step FROM numbered QUALIFY step <= last_step
)
SELECT first_source AS channel, count(*) AS touches, count(*) FILTER (step = 1) AS first_touch,
    count(*) FILTER (step = last_step) AS last_touch, sum(1 / last_step) AS even_credit
FROM journeys
GROUP BY ALL
