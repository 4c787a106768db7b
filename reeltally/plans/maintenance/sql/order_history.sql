-- uses: normalize_sales, loadable_snapshots
SELECT
    record_id, min(snapshot_id) AS valid_from, arg_max_null(next_id, snapshot_id) AS valid_to,
    product_type, channel_name, platform, month_label, log_date, revenue, device_count
FROM (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY record_id, product_type, channel_name, platform, month_label, log_date,
            revenue, device_count
        ORDER BY load_no
    ) AS run
    FROM normalize_sales JOIN loadable_snapshots USING (snapshot_id)
    WHERE record_id IS NOT NULL
)
GROUP BY record_id, run, product_type, channel_name, platform, month_label, log_date, revenue,
    device_count
