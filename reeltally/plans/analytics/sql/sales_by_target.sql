-- uses: channel_dimension
SELECT
    target_name, date_trunc('month', log_date)::DATE AS month_start, log_date, created_at, revenue
FROM tiktok_sales
JOIN channel_dimension ON display_name = channel_name
WHERE log_date IS NOT NULL
