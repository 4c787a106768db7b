-- uses: dedup_within_feed, rename_feed_fields
WITH ranked AS (
    SELECT
        response_id, item_no, lower(header) AS words, nullif(text, '') AS text,
        min([feed_pos, response_id, item_no, cell_no]) OVER (PARTITION BY snapshot_id, header)
            || [cell_no] AS rank
    FROM rename_feed_fields
    SEMI JOIN dedup_within_feed USING (response_id, item_no)
),
picked AS (
    SELECT
        response_id, item_no,
        arg_min(text, rank) FILTER (regexp_matches(words, 'nguồn khách|nguon khach|channel'))
            AS channel_raw,
        arg_min(text, rank) FILTER (regexp_matches(words, 'tổng tiền bán|revenue|số tiền'))
            AS amount_text,
        arg_min(text, rank) FILTER (regexp_matches(words, 'số box|so box')) AS boxes_text,
        arg_min(text, rank) FILTER (regexp_matches(words, 'số router|so router')) AS routers_text,
        arg_min(text, rank) FILTER (regexp_matches(words, 'ngày mua|log_date|ngày thanh toán'))
            AS date_text,
        arg_min(text, rank) FILTER (regexp_matches(words, 'tuần')) AS week_text,
        arg_min(text, rank) FILTER (regexp_matches(words, 'tháng|month')) AS month_text,
        arg_min(text, rank) FILTER (regexp_matches(words, 'mã đơn hàng|bill id')) AS code_text
    FROM ranked
    GROUP BY response_id, item_no
)
SELECT kept.*, picked.* EXCLUDE (response_id, item_no)
FROM dedup_within_feed kept
LEFT JOIN picked USING (response_id, item_no)
