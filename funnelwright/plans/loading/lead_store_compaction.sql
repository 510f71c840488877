SELECT created_month, count(*) AS stored_rows, count(DISTINCT lead_id) AS records, max(loaded_at) AS last_loaded_at
FROM lead_rows
GROUP BY created_month
