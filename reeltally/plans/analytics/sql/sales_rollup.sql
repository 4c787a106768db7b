-- uses: stored_orders
SELECT
    grouping(month_start, platform, product_type)::INT AS level,
    month_start, platform, product_type,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(order_count), 0)::BIGINT AS orders,
    coalesce(sum(device_count), 0)::BIGINT AS devices,
    count(DISTINCT channel_name) AS channels,
    if(orders > 0, coalesce(sum(revenue), 0) / orders, NULL) AS average_order
FROM (SELECT *, date_trunc('month', log_date)::DATE AS month_start FROM stored_orders)
GROUP BY CUBE (month_start, platform, product_type)
HAVING count(*) > 0
