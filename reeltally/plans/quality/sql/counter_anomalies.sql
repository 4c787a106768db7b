-- uses: video_day_series
WITH readings AS (
    SELECT
        video_id, log_date,
        unnest(['views', 'likes', 'comments', 'shares', 'saves']) AS counter,
        unnest([total_views, total_likes, total_comments, total_shares, total_saves]) AS total
    FROM video_day_series
)
SELECT
    later.video_id, later.log_date, later.counter,
    CASE
        WHEN later.total IS NULL THEN 'missing'
        WHEN later.total = 0 AND earlier.total > 0 THEN 'reset'
        WHEN later.total < earlier.total THEN 'drop'
    END AS kind,
    later.total, earlier.total AS previous_total, earlier.log_date AS previous_date
FROM readings later
ASOF JOIN (FROM readings WHERE total IS NOT NULL) earlier
    ON earlier.video_id = later.video_id AND earlier.counter = later.counter
    AND earlier.log_date < later.log_date
WHERE kind IS NOT NULL
