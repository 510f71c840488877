WITH visits AS (
    SELECT *, period = '2025' AND month(created_date) <= 6 AS is_prior, period = 'H12026' AS is_current
    FROM lead_rows
    WHERE qualified AND organic AND country IS NOT NULL AND url_path IS NOT NULL AND period IS NOT NULL
),
paths AS (
    SELECT url_path,
        count(DISTINCT lead_id) FILTER (is_prior) AS prior_leads,
        count(DISTINCT lead_id) FILTER (is_current) AS current_leads,
        100 * (current_leads - prior_leads) / nullif(prior_leads, 0) AS yoy_pct
    FROM visits
    GROUP BY url_path
    HAVING count(DISTINCT lead_id) >= 5
),
worst AS (
    SELECT url_path, country_key AS worst_country,
        count(DISTINCT lead_id) FILTER (is_prior) - count(DISTINCT lead_id) FILTER (is_current) AS worst_loss
    FROM visits
    GROUP BY url_path, country_key
    HAVING bool_or(is_prior)
    QUALIFY row_number() OVER (PARTITION BY url_path ORDER BY worst_loss DESC, country_key) = 1
)
SELECT * FROM paths JOIN worst USING (url_path) WHERE yoy_pct <= -10
