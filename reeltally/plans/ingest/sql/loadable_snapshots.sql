-- uses: validate_feed_runs
SELECT
    snapshot_id,
    lag(snapshot_id) OVER in_order AS previous_id,
    lead(snapshot_id) OVER in_order AS next_id,
    row_number() OVER in_order AS load_no
FROM validate_feed_runs
WHERE verdict = 'loadable'
WINDOW in_order AS (ORDER BY snapshot_id)
