SELECT DISTINCT lead_id, loaded_at,
    CASE WHEN created_date IS NULL THEN 'no_created_date' WHEN normal_email IS NULL THEN 'no_email' ELSE 'accepted' END
        AS outcome,
    created_date, qualified AS is_qualified
FROM lead_rows
