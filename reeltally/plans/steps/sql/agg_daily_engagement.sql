-- uses: video_daily_deltas
SELECT
    log_date, channel_key, editor_name,
    sum(COLUMNS('daily_(.*)'))::BIGINT AS 'total_\1',
    sum(daily_likes + daily_comments + daily_shares + daily_saves)::BIGINT AS total_engagement
FROM video_daily_deltas
GROUP BY log_date, channel_key, editor_name
