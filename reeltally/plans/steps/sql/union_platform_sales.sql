-- uses: stored_orders
SELECT * EXCLUDE (channel_key) FROM stored_orders
