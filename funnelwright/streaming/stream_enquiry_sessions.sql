WITH enquiries AS (
    SELECT *,
        coalesce(created_date - lag(created_date) OVER (PARTITION BY clean_email ORDER BY created_date) > 30, true) AS opens
    FROM lead_rows
    WHERE qualified AND created_date IS NOT NULL AND clean_email <> ''
)
SELECT clean_email, min(created_date) AS first_date, max(created_date) AS last_date, count(DISTINCT lead_id) AS records,
    bool_or(converted) AS has_conversion
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY clean_email ORDER BY created_date) AS session_no FROM enquiries)
GROUP BY clean_email, session_no
