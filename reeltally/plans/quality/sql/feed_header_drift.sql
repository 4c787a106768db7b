-- uses: unwrap_feed_records, landed_cells
WITH fetches AS (
    SELECT
        snapshot_id, feed_pos, count(*) AS all_records,
        lag(snapshot_id) OVER (PARTITION BY feed_pos ORDER BY snapshot_id) AS previous_id
    FROM unwrap_feed_records
    GROUP BY snapshot_id, feed_pos
),
present AS (
    SELECT
        snapshot_id AS seen_in, feed_pos, header,
        count(*) AS cells, count(nullif(text, '')) AS texts
    FROM landed_cells
    GROUP BY ALL
)
SELECT
    snapshot_id, fetches.feed_pos, header,
    coalesce(max(cells) FILTER (seen_in = snapshot_id), 0) AS records,
    coalesce(max(texts) FILTER (seen_in = snapshot_id), 0) AS filled,
    filled / all_records AS fill_rate,
    CASE
        WHEN previous_id IS NULL THEN 'first'
        WHEN count(*) = 2 THEN 'kept'
        WHEN records > 0 THEN 'new'
        ELSE 'gone'
    END AS drift
FROM fetches
JOIN present ON present.feed_pos = fetches.feed_pos AND seen_in IN (snapshot_id, previous_id)
GROUP BY snapshot_id, fetches.feed_pos, header, all_records, previous_id
