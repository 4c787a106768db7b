-- uses: ingest_sales, daily_channel_revenue
WITH shown AS (SELECT *, true AS was_there FROM daily_channel_revenue),
tiktok_sales AS (
    SELECT * EXCLUDE (table_name) FROM ingest_sales WHERE table_name = 'tiktok_sales'
),
instagram_sales AS (
    SELECT * EXCLUDE (table_name) FROM ingest_sales WHERE table_name = 'instagram_sales'
),
report AS (
    SELECT *, true AS is_there FROM (
-- include: daily_channel_revenue
    )
)
SELECT 1 AS batch_no, log_date, channel_key, 'insert' AS action, revenue, orders, devices FROM shown
UNION ALL
SELECT
    2, coalesce(report.log_date, shown.log_date), coalesce(report.channel_key, shown.channel_key),
    CASE WHEN was_there IS NULL THEN 'insert' WHEN is_there IS NULL THEN 'delete' ELSE 'update' END,
    report.revenue, report.orders, report.devices
FROM report
FULL JOIN shown
    ON report.log_date IS NOT DISTINCT FROM shown.log_date
    AND report.channel_key IS NOT DISTINCT FROM shown.channel_key
WHERE was_there IS DISTINCT FROM is_there
    OR report.orders IS DISTINCT FROM shown.orders
    OR report.devices IS DISTINCT FROM shown.devices
    OR (report.revenue IS NULL) != (shown.revenue IS NULL)
    OR report.revenue != shown.revenue AND abs(report.revenue - shown.revenue) > 0.001
