-- uses: surviving_orders
SELECT snapshot_id, feed_pos, response_id, item_no, record_id, order_code FROM surviving_orders
