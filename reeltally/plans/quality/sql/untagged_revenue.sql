-- uses: newest_orders
SELECT
    lower(channel_name) AS name_key,
    count(*) FILTER (platform = 'unknown') AS lost_orders,
    sum(revenue) FILTER (platform = 'unknown') AS lost_revenue,
    count(*) FILTER (platform = 'tiktok') AS tiktok_orders,
    count(*) FILTER (platform = 'instagram') AS instagram_orders,
    CASE sign(tiktok_orders - instagram_orders) WHEN 1 THEN 'tiktok' WHEN -1 THEN 'instagram' END
        AS suggested_platform
FROM newest_orders
GROUP BY name_key
HAVING lost_orders > 0
