-- uses: channel_days
SELECT
    today.channel_key, today.log_date,
    sum(past.views) FILTER (today.log_date - past.log_date < 7)::BIGINT AS views_7d,
    sum(past.views)::BIGINT AS views_28d,
    sum(past.revenue) FILTER (today.log_date - past.log_date < 7) AS revenue_7d,
    sum(past.revenue) AS revenue_28d,
    if(views_28d > 0, 1000 * revenue_28d / views_28d, NULL) AS revenue_per_1000_views
FROM channel_days today
JOIN channel_days past
    ON past.channel_key = today.channel_key
    AND past.log_date BETWEEN today.log_date - 27 AND today.log_date
GROUP BY today.channel_key, today.log_date
