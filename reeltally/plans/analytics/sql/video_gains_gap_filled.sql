-- uses: video_day_series
WITH readings AS (
    SELECT
        video_id, log_date AS read_on, total_views,
        coalesce(lag(log_date) OVER in_order, log_date - 1) AS last_read_on,
        coalesce(lag(total_views) OVER in_order, 0) AS last_total
    FROM video_day_series
    WHERE total_views IS NOT NULL
    WINDOW in_order AS (PARTITION BY video_id ORDER BY log_date)
)
SELECT
    video_id, last_read_on + step::INT AS log_date, log_date = read_on AS observed,
    last_total + (total_views - last_total) * step / (read_on - last_read_on) AS estimated_total,
    (total_views - last_total) / (read_on - last_read_on) AS daily_views
FROM (SELECT *, unnest(generate_series(1, read_on - last_read_on)) AS step FROM readings)
