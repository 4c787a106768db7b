-- uses: video_daily_deltas
SELECT
    week_start, channel_key,
    row_number() OVER (
        PARTITION BY week_start, channel_key ORDER BY views + 5 * engagement DESC, video_id
    )::INT AS place,
    video_id, views, engagement, views + 5 * engagement AS viral_score
FROM (
    SELECT
        date_trunc('week', log_date)::DATE AS week_start, channel_key, video_id,
        coalesce(sum(daily_views), 0)::BIGINT AS views,
        coalesce(sum(daily_likes + daily_comments + daily_shares + daily_saves), 0)::BIGINT
            AS engagement
    FROM video_daily_deltas
    WHERE video_id IS NOT NULL AND channel_key IS NOT NULL AND log_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
