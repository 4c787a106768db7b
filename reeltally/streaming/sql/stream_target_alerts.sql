-- uses: target_coverage
SELECT target_name, month_start, target_revenue, created_at AS reached_at, revenue_then
FROM (
    SELECT *, sum(coalesce(revenue, 0)) OVER (
        PARTITION BY target_name, month_start ORDER BY created_at
    ) AS revenue_then
    FROM sales_by_target
)
JOIN target_coverage USING (target_name, month_start)
WHERE target_revenue > 0 AND revenue_then >= target_revenue
QUALIFY row_number() OVER (PARTITION BY target_name, month_start ORDER BY created_at) = 1
