-- uses: surviving_orders
SELECT platform || '_sales' AS table_name, snapshot_id, feed_pos, response_id, item_no, platform
FROM surviving_orders
WHERE platform IN ('tiktok', 'instagram')
