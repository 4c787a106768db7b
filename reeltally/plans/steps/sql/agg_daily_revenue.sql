-- uses: daily_channel_revenue
SELECT log_date, channel_key, revenue, leads FROM daily_channel_revenue
