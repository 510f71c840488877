WITH terms AS (
    SELECT product, array_to_string(words, ' ') AS term, coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks,
        coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros, sum(form_fills)::BIGINT AS fills
    FROM term_rows JOIN mapped_products USING (ad_group_id)
    WHERE len(words) > 0
    GROUP BY ALL
),
keywords AS (
    SELECT DISTINCT product, array_to_string(words, ' ') AS keyword, len(words) AS word_count
    FROM (SELECT ad_group_id, regexp_extract_all(lower(keyword_text), '[^\t-\r\x85\pZ]+') AS words FROM keyword_stats)
    JOIN mapped_products USING (ad_group_id)
    WHERE len(words) > 0
)
SELECT t.product, term AS search_term, ad_clicks, cost_micros, fills AS form_fills,
    first(keyword ORDER BY word_count DESC, keyword) AS best_keyword,
    CASE WHEN best_keyword IS NULL THEN 'none' WHEN best_keyword = term THEN 'exact' ELSE 'phrase' END AS coverage
FROM terms t LEFT JOIN keywords k ON k.product = t.product AND contains(' ' || term || ' ', ' ' || keyword || ' ')
WHERE fills > 0
GROUP BY t.product, term, ad_clicks, cost_micros, fills
