-- uses: join_channel_dim, read_targets
SELECT
    sold.month_label, target_name, sold.channel_name, actual_revenue, actual_orders, channel_key,
    revenue_goal AS target_revenue, leads_goal AS target_leads
FROM join_channel_dim sold
LEFT JOIN read_targets goal
    ON goal.month_label = sold.month_label AND goal.channel_name = sold.target_name
