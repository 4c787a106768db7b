-- uses: unwrap_feed_records
SELECT
    record_id, min(snapshot_id) OVER copies AS first_snapshot_id, snapshot_id AS last_snapshot_id,
    count(*) OVER copies AS sightings, feed, response_id, item_no
FROM unwrap_feed_records
WHERE record_id IS NOT NULL
WINDOW copies AS (PARTITION BY record_id)
QUALIFY row_number() OVER (copies ORDER BY snapshot_id DESC, feed_pos, response_id, item_no) = 1
