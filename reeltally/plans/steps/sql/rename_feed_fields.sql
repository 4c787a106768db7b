-- uses: landed_cells
SELECT
    snapshot_id, feed_pos, response_id, item_no, cell_no,
    CASE
        WHEN feed_pos <> 1 THEN header
        WHEN header = 'Số tiền' THEN 'Tổng tiền bán'
        WHEN header = 'Tuần' THEN 'Tuần ttrong tháng'
        WHEN header = 'Ngày thanh toán' THEN 'Ngày mua'
        ELSE header
    END AS header,
    text
FROM landed_cells
WHERE snapshot_id IS NOT NULL
