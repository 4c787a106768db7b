-- uses: upgrade_sales_schema
SELECT
    channel_name, log_date, revenue, created_at, platform, channel_raw, device_count, order_count,
    record_id, week_label, month_label, product_type
FROM upgrade_sales_schema
