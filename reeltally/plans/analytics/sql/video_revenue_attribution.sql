-- uses: video_daily_deltas, daily_channel_revenue
SELECT channel_key, video_id, sum(credit) AS attributed_revenue, count(*) AS sales_days
FROM (
    SELECT
        sold.channel_key, video_id,
        coalesce(revenue, 0) * coalesce(
            sum(daily_views)
                / sum(sum(daily_views)) OVER (PARTITION BY sold.channel_key, sold.log_date),
            1
        ) AS credit
    FROM daily_channel_revenue sold
    LEFT JOIN (FROM video_daily_deltas WHERE daily_views > 0 AND video_id IS NOT NULL) gains
        ON gains.channel_key = sold.channel_key
        AND gains.log_date BETWEEN sold.log_date - 6 AND sold.log_date
    WHERE sold.channel_key IS NOT NULL AND sold.log_date IS NOT NULL
    GROUP BY sold.channel_key, sold.log_date, revenue, video_id
)
GROUP BY channel_key, video_id
