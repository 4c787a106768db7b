-- uses: target_coverage
SELECT
    goal.target_name,
    goal.month_start + (day - 1)::INT AS log_date,
    coalesce(sum(revenue), 0) AS month_to_date,
    target * day / days AS expected_to_date,
    month_to_date * days / day AS projected_revenue,
    month_to_date * days >= target * day AS on_track
FROM (
    SELECT
        target_name, month_start, target_revenue::DOUBLE AS target,
        day(last_day(month_start)) AS days, unnest(generate_series(1, days)) AS day
    FROM target_coverage
    WHERE target_revenue > 0
) goal
LEFT JOIN sales_by_target sale
    ON sale.target_name = goal.target_name AND sale.month_start = goal.month_start
    AND day(sale.log_date) <= day
GROUP BY goal.target_name, goal.month_start, target, day, days
