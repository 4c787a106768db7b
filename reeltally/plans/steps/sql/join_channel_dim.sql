-- uses: agg_monthly_sales, channel_dimension
SELECT channel_name, month_label, actual_revenue, actual_orders, channel_key, target_name
FROM agg_monthly_sales
JOIN channel_dimension ON display_name = channel_name
