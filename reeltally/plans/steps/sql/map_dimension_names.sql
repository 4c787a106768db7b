-- uses: channel_dimension
SELECT channel_name, count(*) AS occurrences, target_name, tiktok_stats_name
FROM tiktok_sales
JOIN channel_dimension ON display_name IS NOT DISTINCT FROM channel_name
GROUP BY ALL
