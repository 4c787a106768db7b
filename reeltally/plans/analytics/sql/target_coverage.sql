-- uses: sales_by_target, read_targets
SELECT
    target_name, month_start, coalesce(sold, 0) AS actual_revenue, target_revenue,
    if(target_revenue > 0, actual_revenue / target_revenue * 100, NULL) AS achievement_rate,
    if(target_revenue > 0, if(actual_revenue >= target_revenue, 'met', 'missed'), 'no_target')
        AS status
FROM (SELECT target_name, month_start, sum(revenue) AS sold FROM sales_by_target GROUP BY ALL)
FULL JOIN (
    SELECT
        channel_name AS target_name,
        strptime(regexp_extract(month_label, '\d+/\d+'), '%m/%Y')::DATE AS month_start,
        max(revenue_goal) AS target_revenue
    FROM read_targets
    WHERE channel_name IS NOT NULL
        AND regexp_full_match(month_label, '(T|Tháng )([1-9]|10|11|12)/[1-9]\d\d\d')
    GROUP BY ALL
) USING (target_name, month_start)
