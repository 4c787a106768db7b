-- uses: video_day_series
SELECT today.*, today.total_views - yesterday.total_views AS gain
FROM video_day_series today
JOIN video_day_series yesterday
    ON yesterday.video_id = today.video_id AND yesterday.log_date = today.log_date - 1
WHERE gain IS NOT NULL
