-- uses: stored_sales_tables
SELECT
    table_name, log_date, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_rows,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
    max(delay) AS max_delay, max(arrived_at) AS last_arrival
FROM (
    SELECT *, greatest(arrived_at::DATE - log_date, 0)::INT AS delay
    FROM (
        SELECT table_name, log_date, created_at AS arrived_at FROM stored_sales_tables
        UNION ALL
        SELECT 'video_snapshots', log_date, loaded_at FROM video_snapshots
    )
)
WHERE log_date IS NOT NULL
GROUP BY table_name, log_date
