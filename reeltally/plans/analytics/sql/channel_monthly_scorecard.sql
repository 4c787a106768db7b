-- uses: daily_performance, posting_quota
WITH months AS (
    SELECT
        channel_key,
        date_trunc('month', coalesce(log_date, period_start))::DATE AS month_start,
        coalesce(sum(total_views), 0)::BIGINT AS views,
        coalesce(sum(total_engagement), 0)::BIGINT AS engagement,
        coalesce(sum(actual_videos), 0)::BIGINT AS posts,
        count(editor_name) FILTER (status IS NOT NULL) AS editors,
        count(editor_name) FILTER (status = 'PASS') AS editors_passing,
        coalesce(sum(orders), 0)::BIGINT AS orders,
        coalesce(sum(revenue), 0) AS revenue
    FROM (
        SELECT * EXCLUDE (revenue) FROM daily_performance
        UNION ALL BY NAME SELECT * FROM posting_quota WHERE period_type = 'MONTHLY'
        UNION ALL BY NAME SELECT * FROM stage_sales
    )
    WHERE channel_key IS NOT NULL AND month_start IS NOT NULL
    GROUP BY channel_key, month_start
)
SELECT
    later.*,
    if(earlier.revenue > 0, (later.revenue - earlier.revenue) / earlier.revenue, NULL)
        AS revenue_growth
FROM months later
LEFT JOIN months earlier
    ON earlier.channel_key = later.channel_key
    AND earlier.month_start = later.month_start - INTERVAL 1 MONTH
