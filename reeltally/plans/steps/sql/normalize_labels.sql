-- uses: resolve_order_fields
SELECT
    week_text, month_text, coalesce(week_text, '') AS week_label,
    coalesce(replace(month_text, 'Tháng ', 'T'), '') AS month_label, count(*) AS occurrences
FROM resolve_order_fields
GROUP BY week_text, month_text
