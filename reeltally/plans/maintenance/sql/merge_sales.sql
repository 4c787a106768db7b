-- uses: normalize_sales, loadable_snapshots, stored_orders
WITH incoming AS (
    SELECT * EXCLUDE (snapshot_id)
    FROM normalize_sales
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM loadable_snapshots)
        AND record_id IS NOT NULL AND platform IN ('tiktok', 'instagram')
)
SELECT *, 'updated' AS action FROM incoming SEMI JOIN stored_orders USING (record_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN stored_orders USING (record_id)
UNION ALL
SELECT * EXCLUDE (channel_key), 'kept' FROM stored_orders ANTI JOIN incoming USING (record_id)
