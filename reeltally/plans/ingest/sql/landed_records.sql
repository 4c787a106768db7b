-- uses: landed_items
SELECT
    snapshot_id, feed, feed_pos, response_id, item_no, region,
    nullif(if(
        coalesce((item -> '$.record_id')::VARCHAR, 'null')
            IN ('null', 'false', '0', '0.0', '-0.0', '""'),
        item ->> '$.id',
        item ->> '$.record_id'
    ), '') AS record_id,
    json_keys(coalesce(item -> '$.fields', item)) AS headers,
    json_extract_string(coalesce(item -> '$.fields', item), '$.*') AS texts
FROM landed_items
QUALIFY NOT bool_or(broken) OVER (PARTITION BY snapshot_id, response_id)
