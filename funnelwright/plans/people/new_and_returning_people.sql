WITH visits AS (
    SELECT *, min(created_month) OVER (PARTITION BY clean_email) AS first_ever,
        min(created_month) OVER (PARTITION BY clean_email, year(created_month)) AS first_in_year
    FROM lead_rows
    WHERE qualified AND created_month IS NOT NULL AND clean_email IS NOT NULL
)
SELECT market, created_month, count(DISTINCT clean_email) AS leads,
    count(DISTINCT clean_email) FILTER (first_ever = created_month) AS new_people,
    count(DISTINCT clean_email) FILTER (first_in_year < created_month) AS returning_same_year,
    count(DISTINCT clean_email) FILTER (first_in_year = created_month AND first_ever < created_month) AS returning_earlier
FROM visits
WHERE market IS NOT NULL
GROUP BY ALL
