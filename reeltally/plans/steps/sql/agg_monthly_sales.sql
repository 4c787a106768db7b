SELECT
    label AS month_label, channel_name,
    sum(revenue) AS actual_revenue, sum(order_count)::BIGINT AS actual_orders
FROM (SELECT *, replace(month_label, 'Tháng ', 'T') AS label FROM tiktok_sales)
GROUP BY label, channel_name
