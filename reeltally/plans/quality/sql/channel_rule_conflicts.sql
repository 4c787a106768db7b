-- uses: stored_orders, channel_dimension, stage_video_stats
SELECT
    channel_name, sales_key, target_name,
    lower(trim(target_name, ' ')) = sales_key AS rules_agree,
    EXISTS (FROM stage_video_stats seen WHERE seen.channel_key = sales_key) AS has_videos,
    EXISTS (FROM channel_targets goal WHERE goal.channel_name = target_name) AS has_target,
    order_rows, revenue
FROM (
    SELECT
        channel_name, channel_key AS sales_key, count(*) AS order_rows,
        coalesce(sum(revenue), 0) AS revenue
    FROM stored_orders
    WHERE platform = 'tiktok'
    GROUP BY ALL
)
JOIN channel_dimension ON display_name = channel_name
