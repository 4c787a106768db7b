-- uses: video_day_series
SELECT
    date_trunc('week', published_date)::DATE AS cohort_week,
    (log_date - published_date)::INT AS age_days,
    count(*) AS readings,
    avg(total_views) AS mean_views,
    list(total_views ORDER BY total_views)[(count(*) + 1) // 2] AS median_views,
    list(total_views ORDER BY total_views)[(count(*) * 9 + 9) // 10] AS p90_views
FROM video_day_series
WHERE total_views IS NOT NULL AND published_date <= log_date
GROUP BY cohort_week, age_days
