-- uses: normalize_sales, loadable_snapshots
WITH loaded AS (
    SELECT * FROM normalize_sales JOIN loadable_snapshots USING (snapshot_id)
    WHERE record_id IS NOT NULL
),
compared AS (
    SELECT
        coalesce(b.snapshot_id, a.next_id) AS snapshot_id,
        coalesce(a.snapshot_id, b.previous_id) AS previous_snapshot_id,
        coalesce(a.record_id, b.record_id) AS record_id,
        CASE WHEN a.record_id IS NULL THEN 'added' WHEN b.record_id IS NULL THEN 'removed'
            ELSE 'edited' END AS change,
        if(change <> 'edited', '', concat_ws(
            ',',
            if(a.channel_name IS DISTINCT FROM b.channel_name, 'channel_name', NULL),
            if(a.channel_raw IS DISTINCT FROM b.channel_raw, 'channel_raw', NULL),
            if(a.device_count IS DISTINCT FROM b.device_count, 'device_count', NULL),
            if(a.log_date IS DISTINCT FROM b.log_date, 'log_date', NULL),
            if(a.month_label IS DISTINCT FROM b.month_label, 'month_label', NULL),
            if(a.platform IS DISTINCT FROM b.platform, 'platform', NULL),
            if(a.product_type IS DISTINCT FROM b.product_type, 'product_type', NULL),
            if(a.revenue IS DISTINCT FROM b.revenue, 'revenue', NULL),
            if(a.week_label IS DISTINCT FROM b.week_label, 'week_label', NULL)
        )) AS changed_columns,
        coalesce(b.revenue, 0) - coalesce(a.revenue, 0) AS revenue_delta
    FROM loaded a
    FULL JOIN loaded b ON b.snapshot_id = a.next_id AND b.record_id = a.record_id
)
SELECT * FROM compared
WHERE snapshot_id IS NOT NULL AND previous_snapshot_id IS NOT NULL
    AND (change <> 'edited' OR changed_columns <> '')
