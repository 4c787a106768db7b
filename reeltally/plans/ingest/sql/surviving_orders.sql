-- Every snapshot's deduplicated orders, with their position and the text as it was typed.
-- uses: parse_order_values, attribute_channels
WITH cleaned AS (
    SELECT
        typed.* EXCLUDE (channel_raw), typed.channel_raw AS channel_text,
        feed AS product_type, source.channel_raw, channel_name, platform,
        coalesce(week_text, '') AS week_label,
        replace(coalesce(month_text, ''), 'Tháng ', 'T') AS month_label,
        log_date, revenue, 1 AS order_count, run_at AS created_at
    FROM typed_values typed
    JOIN parse_order_values USING (response_id, item_no)
    JOIN attribute_channels source ON source.channel_raw = coalesce(typed.channel_raw, '')
    LEFT JOIN feed_runs ON feed_runs.snapshot_id = typed.snapshot_id
)
SELECT * FROM cleaned
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, record_id ORDER BY feed_pos, response_id, item_no
) = 1
UNION ALL
SELECT * FROM cleaned
WHERE record_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, product_type, channel_raw, channel_name, platform, week_label,
        month_label, log_date, revenue, device_count, order_code
    ORDER BY feed_pos, response_id, item_no
) = 1
