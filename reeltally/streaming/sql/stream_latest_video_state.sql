-- uses: video_day_series
SELECT *, min(log_date) OVER (PARTITION BY video_id) AS first_seen
FROM video_day_series
QUALIFY log_date = max(log_date) OVER (PARTITION BY video_id)
