-- uses: unwrap_feed_records
SELECT snapshot_id, feed, feed_pos, response_id, item_no, record_id
FROM unwrap_feed_records
QUALIFY record_id IS NULL OR row_number() OVER (
    PARTITION BY snapshot_id, feed_pos, record_id ORDER BY response_id, item_no
) = 1
