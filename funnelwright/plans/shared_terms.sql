-- The default rules as common table expressions, put in front of every job's statement.
WITH dated_leads AS (
    SELECT *,
        try_strptime(regexp_extract(trim(left(created_raw, 11), ' '), '^\d{1,2} [A-Za-z]{3} \d{4}$'), '%d %b %Y')::DATE
            AS created_date,
        try_strptime(regexp_extract(trim(left(converted_raw, 11), ' '), '^\d{1,2} [A-Za-z]{3} \d{4}$'), '%d %b %Y')::DATE
            AS converted_date
    FROM leads
),
brand_themes(brand_theme) AS (
    VALUES ('Branding'), ('Delta - Branding'), ('Cloud Branding'), ('cloud branding'), ('GAM - Branding'),
        ('Omega - Branding'), ('Omega Branding')
),
excluded_countries(excluded_country, sort_order) AS (
    VALUES ('United States', 1), ('India', 2), ('United Kingdom', 3), ('Canada', 4), ('Australia', 5)
),
calendar AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS report_month
),
period_months AS (
    SELECT report_month AS period_month, if(year(report_month) = 2026, 'H12026', year(report_month)::VARCHAR) AS period
    FROM calendar
    WHERE report_month BETWEEN DATE '2024-01-01' AND DATE '2026-06-01'
),
lead_rows AS (
    SELECT l.*, c.market, p.period,
        date_trunc('month', created_date)::DATE AS created_month,
        lower(l.country) AS country_key,
        nullif(lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS normal_email,
        coalesce(status = 'converted', false) AS converted,
        CASE WHEN converted AND converted_date >= created_date THEN (converted_date - created_date)::INT END AS lag_days,
        coalesce(junk = 'false' AND product_line = 'AD_GROUP', false) AS is_valid,
        coalesce(is_valid AND email_status = 'Non Junk Email'
            AND user_type IN ('new', 'adcs', 'mecs', 'inactive customer', 'inactive lead'), false) AS qualified,
        first_source IN ('google / cpc', 'bing / cpc') AS paid,
        paid AND coalesce(campaign_type, '') NOT IN ('Display', 'Performance Max') AS paid_search,
        first_source IN ('google / organic', 'bing / organic', 'organic / (not set)', 'organic') AS organic,
        first_theme IN (SELECT brand_theme FROM brand_themes) AS brand,
        CASE WHEN starts_with(landing_url, '/')
            THEN regexp_replace(regexp_extract(lower(landing_url), '^[^?#]*'), '/$', '') END AS url_path,
        coalesce(regexp_matches(lower(landing_url), '^/(br|fr|de|latam|es|au|za|it|nl|jp|in|uk)(/|$)'), false) AS is_local
    FROM dated_leads l
    LEFT JOIN country_market c ON c.country = l.country
    LEFT JOIN period_months p ON p.period_month = date_trunc('month', created_date)
),
latest_leads AS (
    SELECT * FROM lead_rows QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY loaded_at DESC) = 1
),
spend_rows AS (
    SELECT s.*, p.period,
        coalesce(source_medium, source_medium_alt) AS source_name,
        source_name IN ('google / cpc', 'bing / cpc') AS paid,
        theme IN (SELECT brand_theme FROM brand_themes) AS brand,
        coalesce(lead_type = 'All Leads', false) AS all_leads,
        coalesce(spend_month BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
            AND (product IS NULL OR product IN ('GAM', 'DELTA', 'DELTACLOUD')), false) AS suspect
    FROM (SELECT *, try_strptime(regexp_extract(date_raw, '^\d{4}-\d{2}'), '%Y-%m')::DATE AS spend_month FROM spend) s
    LEFT JOIN period_months p ON p.period_month = s.spend_month
),
theme_matches AS (
    SELECT t.first_theme, r.*
    FROM (SELECT DISTINCT first_theme FROM leads) t
    JOIN theme_rules r ON CASE
        WHEN r.whole_word THEN regexp_matches(upper(t.first_theme), '(^|\W)\Q' || r.term || '\E(\W|$)')
        ELSE contains(upper(t.first_theme), r.term) END
),
theme_labels AS (
    SELECT first_theme,
        first(rule_label ORDER BY rule_order) FILTER (rule_set = 'product7') AS product7,
        first(rule_label ORDER BY rule_order) FILTER (rule_set = 'product5') AS product5,
        first(family ORDER BY rule_order) FILTER (rule_set = 'family') AS family,
        first(rule_label ORDER BY rule_order) FILTER (rule_set = 'family') AS sub_family
    FROM theme_matches
    GROUP BY first_theme
),
search_stats AS (
    SELECT *, date_trunc('month', stat_date)::DATE AS stat_month
    FROM ad_stats
    WHERE network IN ('SEARCH', 'SEARCH_PARTNERS')
),
campaign_rows AS (
    SELECT *, lower(regexp_replace(campaign_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS normal_name
    FROM campaigns
),
ad_group_rows AS (
    SELECT *, lower(regexp_replace(ad_group_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS normal_name
    FROM ad_groups
),
google_links AS (
    SELECT DISTINCT a.campaign_id, a.ad_group_id, s.*
    FROM (SELECT DISTINCT campaign_id, ad_group_id FROM ad_stats) a
    JOIN (SELECT DISTINCT campaign_id, normal_name FROM campaign_rows) c ON c.campaign_id = a.campaign_id
    JOIN (SELECT DISTINCT ad_group_id, normal_name FROM ad_group_rows) g ON g.ad_group_id = a.ad_group_id
    JOIN (
        SELECT DISTINCT spend_key, product, brand,
            lower(regexp_replace(campaign_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS campaign,
            lower(regexp_replace(ad_group_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS ad_group
        FROM spend_rows
        WHERE source_name = 'google / cpc'
    ) s ON s.campaign = c.normal_name AND s.ad_group = g.normal_name
),
ad_targets AS (
    SELECT DISTINCT campaign_id, ad_group_id, spend_key, product
    FROM google_links
    WHERE spend_key IS NOT NULL AND product IS NOT NULL
),
mapped_products AS (
    SELECT ad_group_id, min(product) AS product FROM ad_group_themes GROUP BY ALL HAVING count(DISTINCT product) = 1
),
term_rows AS (
    SELECT *,
        lower(regexp_replace(search_term, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS normal_term,
        regexp_extract_all(lower(search_term), '[^\t-\r\x85\pZ]+') AS words
    FROM search_terms
),
scorecard_windows(scope, side, first_month, last_month) AS (
    VALUES ('month', 'current', DATE '2026-07-01', DATE '2026-07-01'),
        ('month', 'prior', DATE '2025-07-01', DATE '2025-07-01'),
        ('ytd', 'current', DATE '2026-01-01', DATE '2026-07-01'),
        ('ytd', 'prior', DATE '2025-01-01', DATE '2025-07-01')
),
scorecard_metrics(metric) AS (
    VALUES ('qualified_leads'), ('qualified_conversions'), ('valid_leads'), ('valid_conversions'), ('sem_spend'),
        ('sem_leads'), ('sem_conversions')
),
metric_leads AS (
    SELECT 'qualified_leads' AS metric, * FROM lead_rows WHERE qualified
    UNION ALL SELECT 'qualified_conversions', * FROM lead_rows WHERE qualified AND converted
    UNION ALL SELECT 'valid_leads', * FROM lead_rows WHERE is_valid
    UNION ALL SELECT 'valid_conversions', * FROM lead_rows WHERE is_valid AND converted
    UNION ALL SELECT 'sem_conversions', * FROM lead_rows WHERE qualified AND converted AND paid_search AND NOT brand
),
metric_spend AS (
    SELECT 'sem_spend' AS metric, cost_usd::DECIMAL(28, 6) AS amount, * FROM spend_rows WHERE paid AND NOT brand AND NOT suspect
    UNION ALL SELECT 'sem_leads', credited_leads, * FROM spend_rows WHERE paid AND NOT brand AND all_leads
),
scorecard_values AS (
    SELECT scope, side, market, metric, count(DISTINCT clean_email) AS figure
    FROM metric_leads JOIN scorecard_windows ON created_month BETWEEN first_month AND last_month
    GROUP BY ALL
    UNION ALL
    SELECT scope, side, market, metric, round(sum(amount))::BIGINT
    FROM metric_spend JOIN markets USING (spend_key) JOIN scorecard_windows ON spend_month BETWEEN first_month AND last_month
    GROUP BY ALL
)
