-- uses: surviving_orders
SELECT snapshot_id, feed_pos, response_id, item_no, order_count, created_at FROM surviving_orders
