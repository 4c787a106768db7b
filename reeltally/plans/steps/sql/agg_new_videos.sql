-- uses: stage_video_stats
SELECT
    log_date, channel_key, editor_name,
    count(DISTINCT video_id) FILTER (published_date = log_date) AS new_videos
FROM stage_video_stats
GROUP BY ALL
