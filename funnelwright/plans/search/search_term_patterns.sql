WITH uses AS (
    SELECT unnest(list_distinct(words)) AS phrase, 1 AS word_count, * FROM term_rows
    UNION ALL
    SELECT unnest(list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])), 2, * FROM term_rows
)
SELECT phrase, word_count, count(*) AS term_rows, count(DISTINCT ad_group_id) AS ad_group_count,
    coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros,
    coalesce(sum(form_fills), 0)::BIGINT AS form_fills,
    coalesce(sum(cost_micros), 0) / 1000000 / nullif(sum(form_fills), 0) AS inr_per_fill
FROM uses
GROUP BY ALL
