-- uses: channel_days
WITH span AS (
    SELECT
        channel_key, log_date, coalesce(views, 0) AS views, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT
            channel_key,
            unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
        FROM video_daily_deltas
        WHERE channel_key IS NOT NULL
        GROUP BY channel_key
    )
    LEFT JOIN channel_days USING (channel_key, log_date)
),
paired AS (
    SELECT
        today.channel_key, lag_days, later.revenue,
        if(later.revenue IS NULL, NULL, today.views) AS views
    FROM (SELECT *, unnest(range(8))::INT AS lag_days FROM span) today
    LEFT JOIN span later
        ON later.channel_key = today.channel_key AND later.log_date = today.log_date + lag_days
)
SELECT
    channel_key, lag_days, count(revenue) AS pairs,
    if(pairs >= 14 AND count(DISTINCT views) > 1 AND count(DISTINCT revenue) > 1,
       corr(views, revenue), NULL) AS correlation
FROM paired
GROUP BY channel_key, lag_days
