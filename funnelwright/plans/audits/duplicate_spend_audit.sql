WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY date_raw, spend_key, source_medium, source_medium_alt, theme, product, lead_type, campaign_name,
            ad_group_name, cost_usd
    ) AS copy_no
    FROM spend_rows
    WHERE spend_month IS NOT NULL AND cost_usd <> 0
)
SELECT product, spend_month, count(*) AS spend_rows, count(*) FILTER (copy_no > 1) AS surplus_rows,
    sum(cost_usd)::DECIMAL(28, 2) AS booked_usd, (sum(cost_usd) FILTER (copy_no = 1))::DECIMAL(28, 2) AS deduplicated_usd,
    count(*) FILTER (copy_no > 1) / count(*) AS surplus_share
FROM numbered
GROUP BY ALL
