-- uses: daily_performance
SELECT log_date, channel_key, editor_name, revenue, leads FROM daily_performance
