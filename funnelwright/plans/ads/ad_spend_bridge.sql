SELECT campaign_id, ad_group_id, spend_key, product, count(DISTINCT (campaign, ad_group)) AS name_pairs,
    count(*) OVER (PARTITION BY campaign_id, ad_group_id) > 1 AS is_ambiguous
FROM google_links
WHERE spend_key IS NOT NULL AND product IS NOT NULL
GROUP BY campaign_id, ad_group_id, spend_key, product
