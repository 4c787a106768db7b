SELECT
    table_name, column_name, total_rows, total_rows - filled AS null_rows, null_rows = 0 AS passed
FROM (
    UNPIVOT (
        SELECT 'tiktok_sales' AS table_name, count(*) AS total_rows,
            count(COLUMNS(['channel_name', 'log_date', 'revenue']))
        FROM tiktok_sales
        UNION ALL BY NAME
        SELECT 'instagram_sales' AS table_name, count(*) AS total_rows,
            count(COLUMNS(['channel_name', 'log_date', 'revenue']))
        FROM instagram_sales
        UNION ALL BY NAME
        SELECT 'video_snapshots' AS table_name, count(*) AS total_rows,
            count(COLUMNS(['video_id', 'channel_name', 'log_date', 'view_count']))
        FROM video_snapshots
        UNION ALL BY NAME
        SELECT 'channel_targets' AS table_name, count(*) AS total_rows,
            count(COLUMNS(['month_label', 'channel_name', 'target_revenue']))
        FROM channel_targets
    ) ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled
)
