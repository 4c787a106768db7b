-- uses: video_daily_deltas
SELECT video_id, log_date, COLUMNS('daily_.*') FROM video_daily_deltas
