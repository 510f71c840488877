WITH detail AS (
    SELECT market, false AS is_total, sort_order,
        count(DISTINCT email) FILTER (family = 'IDM') AS idm_leads,
        count(DISTINCT email) FILTER (family = 'IDM' AND converted) AS idm_conversions,
        count(DISTINCT email) FILTER (family = 'SIEM') AS siem_leads,
        count(DISTINCT email) FILTER (family = 'SIEM' AND converted) AS siem_conversions
    FROM lead_rows JOIN theme_labels USING (first_theme) JOIN markets USING (market)
    WHERE qualified AND created_month = DATE '2026-07-01'
    GROUP BY market, sort_order
    HAVING idm_leads + siem_leads > 0
)
SELECT * FROM detail
UNION ALL
SELECT 'ROW TOTAL', true, NULL, coalesce(sum(COLUMNS('^(idm|siem)_')), 0)::BIGINT FROM detail
