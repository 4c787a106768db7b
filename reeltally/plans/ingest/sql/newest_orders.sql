-- uses: surviving_orders, loadable_snapshots
SELECT * FROM surviving_orders WHERE snapshot_id = (SELECT max(snapshot_id) FROM loadable_snapshots)
