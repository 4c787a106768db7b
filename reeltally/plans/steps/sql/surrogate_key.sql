SELECT channel_name, count(*) AS occurrences, md5(channel_name) AS channel_key
FROM tiktok_sales
GROUP BY channel_name
