-- uses: landed_pages
SELECT
    snapshot_id, count(DISTINCT feed_pos) AS feeds,
    count(DISTINCT feed_pos) FILTER (records > 0) AS feeds_with_records,
    sum(records) > 0 AS passed
FROM landed_pages
GROUP BY snapshot_id
