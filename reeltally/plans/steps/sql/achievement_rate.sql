-- uses: join_monthly_target
SELECT
    month_label, channel_name, target_name, actual_revenue, target_revenue,
    if(target_revenue > 0, actual_revenue / target_revenue * 100, 0) AS revenue_achievement_rate
FROM join_monthly_target
