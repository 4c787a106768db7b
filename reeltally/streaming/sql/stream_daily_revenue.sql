WITH tiktok_sales AS (
    SELECT DISTINCT * FROM tiktok_sales WHERE record_id IS NOT NULL
    UNION ALL
    SELECT * FROM tiktok_sales WHERE record_id IS NULL
),
instagram_sales AS (
    SELECT DISTINCT * FROM instagram_sales WHERE record_id IS NOT NULL
    UNION ALL
    SELECT * FROM instagram_sales WHERE record_id IS NULL
)
SELECT log_date, platform, channel_key, count(*) AS order_rows, coalesce(sum(revenue), 0) AS revenue
FROM (
-- include: stage_sales
)
GROUP BY log_date, platform, channel_key
