-- uses: unwrap_feed_records
SELECT snapshot_id, feed_pos, response_id, item_no, feed AS product_type FROM unwrap_feed_records
