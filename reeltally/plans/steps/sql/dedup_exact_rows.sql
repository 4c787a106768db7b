-- uses: scan_target_feed
SELECT scan_target_feed.*
FROM scan_target_feed
LEFT JOIN (
    SELECT response_id, item_no, list([header, text] ORDER BY header, text) AS content
    FROM landed_cells
    WHERE snapshot_id IS NULL AND text IS NOT NULL
    GROUP BY ALL
) USING (response_id, item_no)
QUALIFY row_number() OVER (PARTITION BY content ORDER BY response_id, item_no) = 1
