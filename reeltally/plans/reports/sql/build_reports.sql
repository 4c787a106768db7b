-- uses: daily_performance, posting_quota, monthly_attainment, instagram_ledger
SELECT relation, kind, row_count, revenue::DOUBLE AS revenue, views::BIGINT AS views
FROM (
    SELECT 'channel_dimension', 'table', count(*), NULL, NULL FROM channel_dimension
    UNION ALL
    SELECT 'monthly_attainment', 'table', count(*), sum(actual_revenue), NULL
    FROM monthly_attainment
    UNION ALL
    SELECT 'stage_video_stats', 'view', count(*), NULL, sum(total_views) FROM stage_video_stats
    UNION ALL
    SELECT 'video_daily_deltas', 'view', count(*), NULL, sum(total_views) FROM video_daily_deltas
    UNION ALL
    SELECT 'stage_sales', 'view', count(*), sum(revenue), NULL FROM stage_sales
    UNION ALL
    SELECT 'daily_performance', 'view', count(*), sum(revenue), sum(total_views)
    FROM daily_performance
    UNION ALL
    SELECT 'posting_quota', 'view', count(*), NULL, NULL FROM posting_quota
    UNION ALL
    SELECT 'instagram_ledger', 'view', count(*), sum(revenue), NULL FROM instagram_ledger
) measured (relation, kind, row_count, revenue, views)
