-- uses: daily_performance
SELECT
    channel_key,
    coalesce(sum(revenue), 0) AS booked,
    coalesce(sum(revenue) FILTER (shown IS NULL), 0) AS omitted,
    coalesce(sum(revenue * (shown - 1)), 0) AS repeated,
    coalesce(sum(shown_revenue), 0) AS reported
FROM daily_channel_revenue
LEFT JOIN (
    SELECT log_date, channel_key, count(*) AS shown, sum(revenue) AS shown_revenue
    FROM daily_performance
    GROUP BY ALL
) USING (log_date, channel_key)
GROUP BY channel_key
