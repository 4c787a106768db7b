-- uses: stored_orders
SELECT channel_name, count(*) AS occurrences, channel_key
FROM stored_orders
WHERE platform = 'tiktok'
GROUP BY ALL
