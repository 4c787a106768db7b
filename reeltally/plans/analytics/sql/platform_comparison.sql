-- uses: stored_orders
SELECT
    lower(trim(channel_name, ' ')) AS seller,
    date_trunc('month', log_date)::DATE AS month_start,
    coalesce(sum(order_count) FILTER (platform = 'tiktok'), 0)::BIGINT AS tiktok_orders,
    coalesce(sum(order_count) FILTER (platform = 'instagram'), 0)::BIGINT AS instagram_orders,
    coalesce(sum(revenue) FILTER (platform = 'tiktok'), 0) AS tiktok_revenue,
    coalesce(sum(revenue) FILTER (platform = 'instagram'), 0) AS instagram_revenue,
    if(sum(revenue) > 0, instagram_revenue / sum(revenue), NULL) AS instagram_share
FROM stored_orders
WHERE channel_name IS NOT NULL AND log_date IS NOT NULL
GROUP BY seller, month_start
