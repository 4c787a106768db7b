-- uses: stage_sales
SELECT
    log_date, channel_key, sum(revenue) AS revenue, 0::BIGINT AS leads,
    sum(orders)::BIGINT AS orders, sum(device_count)::BIGINT AS devices
FROM stage_sales
GROUP BY log_date, channel_key
