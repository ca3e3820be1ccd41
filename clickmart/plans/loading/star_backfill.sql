-- uses: fact_view, dim_date, dim_user, dim_device
SELECT view_id, product_id, store_id, user_id, device_id, full_date, is_weekend, email_address,
    raw_device_id, resolution
FROM fact_view
LEFT JOIN dim_date USING (date_id)
JOIN dim_user USING (user_id)
JOIN dim_device USING (device_id)
