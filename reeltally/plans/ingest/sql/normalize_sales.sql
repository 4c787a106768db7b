-- uses: surviving_orders
SELECT
    snapshot_id, product_type, record_id, channel_raw, channel_name, platform, week_label,
    month_label, log_date, revenue, device_count, order_count, created_at
FROM surviving_orders
