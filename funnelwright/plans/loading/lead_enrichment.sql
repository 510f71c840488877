SELECT lead_id, loaded_at, CASE WHEN qualified THEN 'qualified' WHEN is_valid THEN 'valid' ELSE 'rejected' END AS tier,
    period, market, if(brand, 'Brand', 'Non-Brand') AS brand_flag, coalesce(product7, first_theme) AS theme_product,
    family, sub_family, url_path, is_local, lag_days
FROM lead_rows LEFT JOIN theme_labels USING (first_theme)
