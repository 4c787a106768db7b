-- uses: video_day_series
SELECT
    video_id, row_number() OVER in_order::INT AS version, channel_key, editor_name, published_date,
    min(log_date) AS valid_from, lead(min(log_date)) OVER in_order AS valid_to,
    count(*) AS days_seen
FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY log_date) - row_number() OVER (
        PARTITION BY video_id, channel_key, editor_name, published_date ORDER BY log_date
    ) AS run
    FROM video_day_series
)
GROUP BY video_id, channel_key, editor_name, published_date, run
WINDOW in_order AS (PARTITION BY video_id ORDER BY min(log_date))
