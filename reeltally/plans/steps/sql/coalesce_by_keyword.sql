-- uses: resolve_order_fields
SELECT snapshot_id, feed_pos, count(COLUMNS('channel_raw|.*_text'))
FROM resolve_order_fields
GROUP BY snapshot_id, feed_pos
