-- uses: stored_orders
SELECT
    platform, record_id, channel_name, product_type, device_count, log_date, revenue,
    median(revenue) OVER peers AS peer_median,
    count(*) OVER peers AS peer_rows,
    CASE WHEN revenue > 5 * peer_median THEN 'high' WHEN revenue * 5 < peer_median THEN 'low' END
        AS direction
FROM stored_orders
WHERE isfinite(revenue) AND revenue > 0
WINDOW peers AS (PARTITION BY product_type, device_count)
QUALIFY peer_rows >= 10 AND direction IS NOT NULL
