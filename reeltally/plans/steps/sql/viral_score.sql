-- uses: video_daily_deltas
SELECT
    video_id, log_date, channel_key, editor_name, daily_views,
    daily_likes + daily_comments + daily_shares + daily_saves AS engagement,
    daily_views + 5 * engagement AS viral_score
FROM video_daily_deltas
