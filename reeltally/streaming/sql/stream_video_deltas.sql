-- uses: video_daily_deltas
SELECT video_id, channel_key, editor_name, log_date, total_views, COLUMNS('daily_.*')
FROM video_daily_deltas
