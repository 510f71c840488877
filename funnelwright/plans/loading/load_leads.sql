SELECT lead_id, loaded_at, email, clean_email, country, status, created_date, created_month, converted_date
FROM lead_rows
