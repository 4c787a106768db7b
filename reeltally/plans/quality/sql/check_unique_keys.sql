-- uses: stored_sales_tables
SELECT *, count(*) AS copies
FROM (
    SELECT 'sales_record' AS check_name, record_id AS key_1, '' AS key_2 FROM stored_sales_tables
    UNION ALL
    SELECT 'video_day', video_id, strftime(log_date, '%Y-%m-%d') FROM video_snapshots
    UNION ALL
    SELECT 'target_month', channel_name, month_label FROM channel_targets
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING copies > 1
