-- uses: video_daily_deltas
WITH ranked AS (
    SELECT
        date_trunc('month', log_date)::DATE AS month_start, editor_name,
        count(DISTINCT video_id) AS videos, count(DISTINCT channel_key) AS channels,
        coalesce(sum(daily_views), 0)::BIGINT AS views,
        coalesce(sum(daily_likes + daily_comments + daily_shares + daily_saves), 0)::BIGINT
            AS engagement,
        views + 5 * engagement AS viral_score,
        rank() OVER (PARTITION BY month_start ORDER BY viral_score DESC) AS place
    FROM video_daily_deltas
    WHERE editor_name IS NOT NULL AND log_date IS NOT NULL
    GROUP BY month_start, editor_name
)
SELECT later.*, earlier.place AS previous_place
FROM ranked later
LEFT JOIN ranked earlier
    ON earlier.editor_name = later.editor_name
    AND earlier.month_start = later.month_start - INTERVAL 1 MONTH
