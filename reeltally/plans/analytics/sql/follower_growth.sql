-- uses: stage_video_stats
SELECT
    channel_key, log_date, followers, followers - before AS gained, days_since,
    if(before > 0, gained / before / days_since, NULL) AS daily_rate
FROM (
    SELECT
        channel_key, log_date, max(follower_count) AS followers,
        lag(max(follower_count)) OVER in_order AS before,
        (log_date - lag(log_date) OVER in_order)::INT AS days_since
    FROM stage_video_stats
    WHERE channel_key IS NOT NULL AND log_date IS NOT NULL AND follower_count IS NOT NULL
    GROUP BY channel_key, log_date
    WINDOW in_order AS (PARTITION BY channel_key ORDER BY log_date)
)
