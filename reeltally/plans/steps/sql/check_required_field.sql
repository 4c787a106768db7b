-- uses: validate_feed_runs
SELECT snapshot_id, records, with_channel, with_channel > 0 AS passed
FROM validate_feed_runs
WHERE responses > 0
