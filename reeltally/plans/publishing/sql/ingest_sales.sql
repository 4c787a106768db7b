-- uses: normalize_sales, loadable_snapshots, stored_sales_tables
WITH loaded AS (
    SELECT platform || '_sales' AS table_name, * EXCLUDE (snapshot_id)
    FROM normalize_sales
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM loadable_snapshots)
        AND platform IN ('tiktok', 'instagram')
)
SELECT * FROM loaded
UNION ALL
SELECT * FROM stored_sales_tables ANTI JOIN loaded USING (table_name)
