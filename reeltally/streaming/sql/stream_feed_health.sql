-- uses: landed_pages
SELECT
    time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, feed, count(*) AS responses,
    count(*) FILTER (failed) AS failed, count(*) FILTER (malformed) AS malformed,
    sum(records)::BIGINT AS records, NOT bool_or(failed OR malformed) AS healthy
FROM landed_pages
GROUP BY window_start, feed
