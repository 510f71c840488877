WITH non_brand AS (
    SELECT ad_group_id FROM ad_group_themes WHERE theme NOT IN (SELECT brand_theme FROM brand_themes)
    EXCEPT
    SELECT ad_group_id FROM ad_group_themes WHERE theme IN (SELECT brand_theme FROM brand_themes)
)
SELECT ad_group_id, period,
    count(DISTINCT normal_term) FILTER (leaks) AS leaked_terms,
    coalesce(sum(cost_micros) FILTER (leaks), 0)::BIGINT AS leaked_micros,
    coalesce(sum(form_fills) FILTER (leaks), 0)::BIGINT AS leaked_fills,
    coalesce(sum(cost_micros), 0)::BIGINT AS total_micros,
    leaked_micros / nullif(total_micros, 0) AS leaked_share
FROM (SELECT *, list_contains(words, 'quorvane') AS leaks FROM term_rows)
JOIN non_brand USING (ad_group_id)
JOIN period_months ON period_month = date_trunc('month', quarter_start)
GROUP BY ad_group_id, period
HAVING bool_or(leaks)
