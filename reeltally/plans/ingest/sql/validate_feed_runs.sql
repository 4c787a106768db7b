-- uses: landed_pages, resolve_order_fields
WITH counted AS (
    SELECT
        snapshot_id,
        max(finished_at) AS finished_at,
        count(response_id) AS responses,
        count(DISTINCT feed_pos) FILTER (feed_pos IN (0, 1, 2)) AS feeds,
        count(*) FILTER (failed) AS failed,
        count(*) FILTER (malformed) AS malformed
    FROM feed_runs
    FULL JOIN landed_pages USING (snapshot_id)
    GROUP BY snapshot_id
),
filled AS (
    SELECT counted.*, count(item_no) AS records, count(channel_raw) AS with_channel
    FROM counted
    LEFT JOIN resolve_order_fields USING (snapshot_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (finished_at),
    CASE
        WHEN finished_at IS NULL THEN 'unfinished'
        WHEN feeds < 3 THEN 'missing_feed'
        WHEN failed > 0 THEN 'failed_response'
        WHEN malformed > 0 THEN 'malformed'
        WHEN records = 0 THEN 'empty'
        WHEN with_channel = 0 THEN 'no_channel'
        ELSE 'loadable'
    END AS verdict
FROM filled
