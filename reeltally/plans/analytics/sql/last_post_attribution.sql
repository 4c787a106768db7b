-- uses: stored_orders, distinct_projection
SELECT
    record_id, sale.channel_key, log_date, revenue, video_id,
    (log_date - published_date)::INT AS days_since_post
FROM (FROM stored_orders WHERE platform = 'tiktok') sale
ASOF LEFT JOIN (
    SELECT channel_key, published_date, min(video_id) AS video_id
    FROM distinct_projection
    WHERE video_id IS NOT NULL
    GROUP BY ALL
) post ON post.channel_key = sale.channel_key AND published_date <= log_date
