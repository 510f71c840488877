WITH people AS (
    SELECT market, created_month, clean_email,
        date_diff('month', created_month, min(converted_date) FILTER (lag_days IS NOT NULL)) AS converted_at_age
    FROM lead_rows
    WHERE qualified AND market IS NOT NULL AND clean_email IS NOT NULL
    GROUP BY market, created_month, clean_email
)
SELECT market, created_month, age::INT AS age_months, count(*) AS cohort_leads,
    count(*) FILTER (converted_at_age = age) AS new_conversions,
    count(*) FILTER (converted_at_age <= age) AS total_conversions,
    100 * total_conversions / cohort_leads AS conversion_pct
FROM people, range(13) a(age)
WHERE created_month + to_months(age::INT) <= DATE '2026-08-01'
GROUP BY market, created_month, age
