-- uses: stage_video_stats
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY video_id
        ORDER BY log_date, total_views, total_likes, total_comments, total_shares, total_saves,
            channel_key, editor_name, follower_count, published_date
    ) AS look
    FROM stage_video_stats
)
SELECT
    later.* EXCLUDE (look),
    earlier.total_views AS prev_views, earlier.total_likes AS prev_likes,
    earlier.total_comments AS prev_comments, earlier.total_shares AS prev_shares,
    earlier.total_saves AS prev_saves
FROM numbered later
LEFT JOIN numbered earlier
    ON earlier.video_id IS NOT DISTINCT FROM later.video_id AND earlier.look = later.look - 1
