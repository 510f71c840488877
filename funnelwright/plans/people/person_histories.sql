SELECT clean_email, count(*) AS deliveries, count(DISTINCT lead_id) AS records,
    count(DISTINCT lead_id) FILTER (qualified) AS qualified_records,
    count(DISTINCT lead_id) FILTER (converted) AS converted_records,
    min(created_date) AS first_enquiry, max(created_date) AS last_enquiry,
    min(converted_date) FILTER (converted) AS first_conversion
FROM lead_rows
WHERE clean_email IS NOT NULL
GROUP BY clean_email
