-- uses: landed_records
SELECT
    snapshot_id, feed_pos, response_id, item_no, record_id,
    generate_subscripts(headers, 1)::INT - 1 AS cell_no, unnest(headers) AS header,
    unnest(texts) AS text
FROM landed_records
