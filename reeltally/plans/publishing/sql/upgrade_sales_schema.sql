SELECT
    'tiktok_sales' AS table_name, NULL::VARCHAR AS product_type, NULL::VARCHAR AS record_id,
    NULL::VARCHAR AS channel_raw, channel_name, NULL::VARCHAR AS platform,
    NULL::VARCHAR AS week_label, NULL::VARCHAR AS month_label, log_date, revenue,
    0 AS device_count, 1 AS order_count, created_at
FROM legacy_sales
