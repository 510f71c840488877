SELECT spend_month, spend_key, source_name, theme, product, lead_type, campaign_name, ad_group_name, credited_leads,
    cost_usd, suspect AS is_suspect
FROM spend_rows
