-- uses: daily_performance
SELECT
    log_date, channel_key, editor_name,
    if(sum(weight) OVER day > 0, weight / sum(weight) OVER day, 1 / count(*) OVER day) AS share,
    share * revenue AS allocated_revenue
FROM (SELECT *, greatest(total_views, 0) AS weight FROM daily_performance)
WHERE log_date IS NOT NULL AND channel_key IS NOT NULL
WINDOW day AS (PARTITION BY log_date, channel_key)
