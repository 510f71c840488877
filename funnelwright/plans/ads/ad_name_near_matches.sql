WITH platform AS (
    SELECT DISTINCT c.normal_name AS candidate_campaign, g.normal_name AS candidate_ad_group
    FROM (SELECT DISTINCT campaign_id, ad_group_id FROM ad_stats)
    JOIN campaign_rows c USING (campaign_id) JOIN ad_group_rows g USING (ad_group_id)
    WHERE c.normal_name IS NOT NULL AND g.normal_name IS NOT NULL
),
booked AS (
    SELECT lower(regexp_replace(campaign_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS campaign,
        lower(regexp_replace(ad_group_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS ad_group,
        coalesce(sum(cost_usd), 0)::DECIMAL(28, 2) AS cost_usd
    FROM spend_rows
    WHERE source_name = 'google / cpc' AND campaign_name IS NOT NULL AND ad_group_name IS NOT NULL
    GROUP BY ALL
),
unlinked AS (
    SELECT * FROM booked ANTI JOIN platform ON campaign = candidate_campaign AND ad_group = candidate_ad_group
),
-- levenshtein counts bytes, so the characters outside ASCII stand in as capitals, which normal text does not have.
compared AS (
    SELECT campaign, ad_group, candidate_campaign, candidate_ad_group,
        levenshtein(translate(campaign, wide, capitals), translate(candidate_campaign, wide, capitals))
            + levenshtein(translate(ad_group, wide, capitals), translate(candidate_ad_group, wide, capitals)) AS distance
    FROM (
        SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
            coalesce(array_to_string(list_distinct(regexp_extract_all(
                campaign || ad_group || candidate_campaign || candidate_ad_group, '[^\x00-\x7f]')), ''), '') AS wide
        FROM unlinked JOIN platform
            ON abs(length(campaign) - length(candidate_campaign)) + abs(length(ad_group) - length(candidate_ad_group)) <= 3
    )
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY campaign, ad_group ORDER BY distance, candidate_campaign, candidate_ad_group) AS place
    FROM compared
    WHERE distance <= 3
    QUALIFY place <= 3
)
SELECT campaign AS campaign_name, ad_group AS ad_group_name, coalesce(place, 0)::INT AS candidate_rank,
    candidate_campaign, candidate_ad_group, distance::INT AS distance, cost_usd
FROM unlinked LEFT JOIN ranked USING (campaign, ad_group)
