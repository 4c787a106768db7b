-- uses: video_daily_deltas, stage_sales
SELECT
    channel_key, log_date,
    coalesce(sum(daily_views), 0)::BIGINT AS views, coalesce(sum(revenue), 0) AS revenue
FROM (SELECT * FROM video_daily_deltas UNION ALL BY NAME SELECT * FROM stage_sales)
WHERE channel_key IS NOT NULL AND log_date IS NOT NULL
GROUP BY channel_key, log_date
