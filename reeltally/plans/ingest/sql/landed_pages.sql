-- uses: landed_items
SELECT
    page.*,
    status <> 200 AS failed,
    status = 200 AND (NOT json_valid(body) OR coalesce(has_broken, false)) AS malformed,
    if(has_broken, 0, coalesce(items, 0)) AS records
FROM feed_responses page
LEFT JOIN (
    SELECT snapshot_id, response_id, count(*) AS items, bool_or(broken) AS has_broken
    FROM landed_items
    GROUP BY ALL
) USING (snapshot_id, response_id)
