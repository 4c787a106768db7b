-- uses: landed_records
SELECT
    snapshot_id, record_id, count(*) AS copies,
    count(DISTINCT list_sort(list_filter(
        list_transform(headers, lambda header, i: [header, texts[i]]),
        lambda cell: cell[2] IS NOT NULL AND cell[1] NOT IN ('id', 'record_id')
    ))) AS variants,
    count(DISTINCT feed_pos) AS feeds,
    first(response_id ORDER BY feed_pos, response_id, item_no) AS kept_response_id,
    first(item_no ORDER BY feed_pos, response_id, item_no) AS kept_item_no
FROM landed_records
WHERE snapshot_id IS NOT NULL AND record_id IS NOT NULL
GROUP BY snapshot_id, record_id
HAVING variants > 1
